"""The stock universe: constituents of Nikkei 225, TOPIX 500 and S&P 500.

Three sources feed one candidate table:

* Japanese list pages: ``wikitable`` tables whose rows start with a
  four-digit code, under section headings that name the sector;
* listed-issue sheets: rows of the size tiers that make up TOPIX 500;
* US list pages: the table with id ``constituents`` and a header row.

A *run* is a calendar month (UTC).  ``universe_build`` resolves each ticker to
one row: latest run first, then Nikkei 225 over TOPIX 500 over S&P 500, then
the latest snapshot, the smallest document id and the earliest position.  The
resolution is one aggregation keyed by ticker with a map-side partial step
(``min`` of an ordering struct), so a ticker present in every snapshot never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import ascii_number, blank_sentinels, ustrip
from tickerlake.functions.joins import sized_broadcast
from tickerlake.sources.html_tables import html_table_rows

UNIVERSE_COLUMNS = ["ticker", "market", "name", "sector", "index_name"]
CONSTITUENT_COLUMNS = ["page_id", "fetched_at", "ticker", "market", "name", "sector", "index_name"]

# Source preference within one run.
SOURCE_RANK = {"Nikkei225": 1, "TOPIX500": 2, "SP500": 3}

# Listed-issue sheet header names: code, issue name, 33-industry sector, size tier.
SHEET_CODE, SHEET_NAME, SHEET_SECTOR, SHEET_TIER = "コード", "銘柄名", "33業種区分", "規模コード"
# Size tiers that make up TOPIX 500 (Core30, Large70, Mid400).
TOPIX500_TIERS = (1.0, 2.0, 4.0)

# Four ASCII digits: a Japanese securities code.
JP_CODE = r"^[0-9]{4}$"


def _sector_from_heading(heading: Column) -> Column:
    """Drop every [...] note and every '(N銘柄)' count, then strip."""
    no_notes = F.regexp_replace(heading, r"\[[^\]]*\]", "")
    no_count = F.regexp_replace(no_notes, r"(?U)[（(]\s*\d+\s*銘柄\s*[）)]", "")
    return F.coalesce(ustrip(no_count), F.lit(""))


def nikkei_constituents(pages: DataFrame, table_rows: DataFrame | None = None,
                        url_marker: str = "/ja/") -> DataFrame:
    """Japanese index members from ``wikitable`` rows of Japanese pages.

    The first occurrence of a code in document order wins within a page.
    """
    jp = pages.where(F.col("url").contains(url_marker)).select("page_id", "fetched_at", "html")
    rows = table_rows if table_rows is not None else html_table_rows(jp)
    code = ustrip(F.get(F.col("cells"), 0))
    cand = (rows.where(F.array_contains("classes", "wikitable") & (F.size("cells") >= 2))
            .select("page_id", "table_pos", "row_pos", code.alias("code"),
                    F.get(F.col("cells"), 1).alias("name"),
                    _sector_from_heading(F.col("heading")).alias("sector"))
            .where(F.col("code").rlike(JP_CODE)))
    first = (cand.groupBy("page_id", "code")
             .agg(F.min(F.struct("table_pos", "row_pos", "name", "sector")).alias("r")))
    meta = pages.select("page_id", "fetched_at")
    return (first.join(meta, "page_id")
            .select("page_id", "fetched_at",
                    F.concat(F.col("code"), F.lit(".T")).alias("ticker"),
                    F.lit("JP").alias("market"),
                    F.col("r.name").alias("name"), F.col("r.sector").alias("sector"),
                    F.lit("Nikkei225").alias("index_name"),
                    F.col("r.table_pos").alias("table_pos"), F.col("r.row_pos").alias("row_pos")))


def topix_constituents(sheet: DataFrame) -> DataFrame:
    """TOPIX 500 members (tiers 1, 2 and 4) from listed-issue sheet rows.

    Header positions are looked up per sheet by name; a sheet whose header
    lacks one of the four names fails the job with a clear message.
    """
    # Every sheet gets a row here, so one without a header does not go unseen.
    header = (sheet.groupBy("sheet_id").agg(F.max(F.when(F.col("row_pos") == 0, F.col("cells"))).alias("cells"))
              .select("sheet_id",
                      *[F.array_position("cells", name).alias(alias) for name, alias in
                        ((SHEET_CODE, "i_code"), (SHEET_NAME, "i_name"),
                         (SHEET_SECTOR, "i_sector"), (SHEET_TIER, "i_tier"))]))
    missing = F.coalesce((F.col("i_code") == 0) | (F.col("i_name") == 0)
                         | (F.col("i_sector") == 0) | (F.col("i_tier") == 0), F.lit(True))
    header = header.select(
        "sheet_id",
        *[F.when(missing, F.raise_error(F.concat(
            F.lit("listed-issue sheet "), F.col("sheet_id").cast("string"),
            F.lit(" lacks a required header column")))).otherwise(F.col(c)).alias(c)
          for c in ("i_code", "i_name", "i_sector", "i_tier")])
    # One header row per sheet: broadcast behind a size check, so sheet rows
    # are never shuffled to meet their header.
    body = sheet.where(F.col("row_pos") > 0).join(sized_broadcast(header), "sheet_id")

    def cell(idx: str) -> Column:
        return F.get(F.col("cells"), F.col(idx) - 1)

    tier = ascii_number(ustrip(cell("i_tier")))
    code = ustrip(cell("i_code"))
    kept = (body.select("sheet_id", "as_of", "row_pos", code.alias("code"),
                        blank_sentinels(cell("i_name")).alias("name"),
                        blank_sentinels(cell("i_sector"), ("-",)).alias("sector"),
                        tier.alias("tier"))
            .where(F.col("tier").isin(*TOPIX500_TIERS) & F.col("code").rlike(JP_CODE)))
    first = (kept.groupBy("sheet_id", "code")
             .agg(F.min(F.struct("row_pos", "as_of", "name", "sector")).alias("r")))
    return first.select("sheet_id", F.col("r.as_of").alias("as_of"),
                        F.concat(F.col("code"), F.lit(".T")).alias("ticker"),
                        F.lit("JP").alias("market"),
                        F.col("r.name").alias("name"), F.col("r.sector").alias("sector"),
                        F.lit("TOPIX500").alias("index_name"),
                        F.col("r.row_pos").alias("row_pos"))


def sp500_constituents(pages: DataFrame, table_rows: DataFrame | None = None,
                       url_marker: str = "/en/", table_id: str = "constituents") -> DataFrame:
    """US index members from the first ``constituents`` table of US pages.

    Columns are found by header name (lower-cased, spaces as '_'); cell text
    keeps inner spaces.  The first row per ticker in table order wins.
    """
    us = pages.where(F.col("url").contains(url_marker)).select("page_id", "fetched_at", "html")
    rows = table_rows if table_rows is not None else html_table_rows(us, keep_text=True)
    tables = rows.where(F.col("table_id") == table_id)
    first_table = tables.groupBy("page_id").agg(F.min("table_pos").alias("table_pos"))
    rows = tables.join(first_table, ["page_id", "table_pos"], "left_semi")
    body = rows.where(~F.col("is_header")).withColumn(
        "hdr", F.transform("header_text", lambda h: F.regexp_replace(F.lower(ustrip(h)), " ", "_")))

    def by_name(name: str) -> Column:
        return F.get(F.col("cells_text"), F.array_position("hdr", name).cast("int") - 1)

    symbol = ustrip(by_name("symbol"))
    cand = (body.where(F.size("cells_text") >= 2)
            .select("page_id", "row_pos",
                    F.translate(symbol, ".", "-").alias("ticker"),
                    blank_sentinels(by_name("security")).alias("name"),
                    blank_sentinels(by_name("gics_sector")).alias("sector"))
            .where(F.col("ticker").isNotNull() & (F.col("ticker") != "")))
    first = cand.groupBy("page_id", "ticker").agg(F.min(F.struct("row_pos", "name", "sector")).alias("r"))
    meta = pages.select("page_id", "fetched_at")
    return (first.join(meta, "page_id")
            .select("page_id", "fetched_at", "ticker", F.lit("US").alias("market"),
                    F.col("r.name").alias("name"), F.col("r.sector").alias("sector"),
                    F.lit("SP500").alias("index_name"), F.col("r.row_pos").alias("row_pos")))


def universe_candidates(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """All constituent rows of the three sources with their ordering keys.

    Columns: ticker, market, name, sector, index_name, run (first day of the
    month), snap_ts, doc_id, pos1, pos2, source_rank.
    """
    nk = nikkei_constituents(pages).select(
        *UNIVERSE_COLUMNS, F.col("fetched_at").alias("snap_ts"), F.col("page_id").alias("doc_id"),
        F.col("table_pos").cast("long").alias("pos1"), F.col("row_pos").cast("long").alias("pos2"))
    tx = topix_constituents(sheet).select(
        *UNIVERSE_COLUMNS, F.col("as_of").cast("timestamp").alias("snap_ts"),
        F.col("sheet_id").alias("doc_id"), F.lit(0).cast("long").alias("pos1"),
        F.col("row_pos").cast("long").alias("pos2"))
    sp = sp500_constituents(pages).select(
        *UNIVERSE_COLUMNS, F.col("fetched_at").alias("snap_ts"), F.col("page_id").alias("doc_id"),
        F.lit(0).cast("long").alias("pos1"), F.col("row_pos").cast("long").alias("pos2"))
    rank = F.lit(None).cast("int")
    for name, r in SOURCE_RANK.items():
        rank = F.when(F.col("index_name") == name, F.lit(r)).otherwise(rank)
    return (nk.unionByName(tx).unionByName(sp)
            .withColumn("run", F.trunc(F.to_date("snap_ts"), "month"))
            .withColumn("source_rank", rank))


def _best_key(prefer_source: bool) -> Column:
    # min() of this struct picks: latest run, best source, latest snapshot,
    # smallest document id, earliest position.
    fields = [(-F.unix_date("run")).alias("k_run")]
    if prefer_source:
        fields.append(F.col("source_rank").alias("k_src"))
    fields += [(-F.unix_micros("snap_ts")).alias("k_ts"), F.col("doc_id").alias("k_doc"),
               F.col("pos1").alias("k_p1"), F.col("pos2").alias("k_p2")]
    return F.struct(*fields, *[F.col(c) for c in UNIVERSE_COLUMNS])


def universe_build(candidates: DataFrame) -> DataFrame:
    """One row per ticker, resolved as the module docstring describes."""
    best = candidates.groupBy("ticker").agg(F.min(_best_key(True)).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in UNIVERSE_COLUMNS])


def index_membership(candidates: DataFrame) -> DataFrame:
    """Every index of each ticker in the ticker's latest run."""
    # Each ticker's latest run is a partial aggregation (one row per ticker),
    # broadcast behind a size check, so a ticker present in every snapshot is
    # never gathered into one task.
    last = sized_broadcast(candidates.groupBy("ticker").agg(F.max("run").alias("run")), derived=True)
    latest = candidates.join(last, ["ticker", "run"], "left_semi")
    best = latest.groupBy("ticker", "index_name").agg(F.min(_best_key(False)).alias("b"))
    return best.select("ticker", "index_name", F.col("b.market").alias("market"),
                       F.col("b.name").alias("name"), F.col("b.sector").alias("sector"))


def index_snapshot_months(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """(index_name, month) for every month in which an index has a snapshot."""
    jp = pages.where(F.col("url").contains("/ja/")).select(
        F.lit("Nikkei225").alias("index_name"), F.trunc(F.to_date("fetched_at"), "month").alias("month"))
    us = pages.where(F.col("url").contains("/en/")).select(
        F.lit("SP500").alias("index_name"), F.trunc(F.to_date("fetched_at"), "month").alias("month"))
    tx = sheet.select(F.lit("TOPIX500").alias("index_name"), F.trunc("as_of", "month").alias("month"))
    return jp.unionByName(us).unionByName(tx).distinct()


def constituent_changes(candidates: DataFrame, months: DataFrame) -> DataFrame:
    """Additions and removals per index between consecutive snapshot months."""
    w = Window.partitionBy("index_name").orderBy("month")
    steps = (months.select("index_name", "month", F.lag("month").over(w).alias("previous_month"))
             .where(F.col("previous_month").isNotNull()))
    members = candidates.select("index_name", F.col("run").alias("month"), "ticker").distinct()
    now = members.join(steps, ["index_name", "month"])
    before = (members.withColumnRenamed("month", "previous_month")
              .join(steps, ["index_name", "previous_month"]))
    keys = ["index_name", "month", "previous_month", "ticker"]
    both = (now.select(*keys, F.lit(True).alias("in_now"))
            .join(before.select(*keys, F.lit(True).alias("in_before")), keys, "full"))
    return (both.where(F.col("in_now").isNull() | F.col("in_before").isNull())
            .select("index_name", "month", "ticker",
                    F.when(F.col("in_now").isNull(), "removed").otherwise("added").alias("change"),
                    "previous_month"))


def universe_counts(universe: DataFrame) -> DataFrame:
    """Total, JP and US rows of the universe; always exactly one row."""
    return universe.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                        F.count_if(F.col("market") == "JP").cast("bigint").alias("jp"),
                        F.count_if(F.col("market") == "US").cast("bigint").alias("us"))


# --- the same results stated in SQL (DuckDB, landed tables as views) ---------

TOPIX_CONSTITUENTS_SQL = """
WITH hdr AS (
  SELECT sheet_id, list_position(cells, 'コード') AS i_code, list_position(cells, '銘柄名') AS i_name,
         list_position(cells, '33業種区分') AS i_sector, list_position(cells, '規模コード') AS i_tier
  FROM issue_sheet WHERE row_pos = 0),
body AS (
  SELECT s.sheet_id, s.as_of, s.row_pos,
         regexp_replace(s.cells[h.i_code], '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS code,
         regexp_replace(s.cells[h.i_name], '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS name,
         regexp_replace(s.cells[h.i_sector], '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS sector,
         regexp_replace(s.cells[h.i_tier], '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS tier
  FROM issue_sheet s JOIN hdr h USING (sheet_id) WHERE s.row_pos > 0)
SELECT sheet_id, as_of, code || '.T' AS ticker, 'JP' AS market,
       CASE WHEN name IS NULL OR name IN ('nan', 'None', 'NaN') THEN '' ELSE name END AS name,
       CASE WHEN sector IS NULL OR sector IN ('nan', 'None', 'NaN', '-') THEN '' ELSE sector END AS sector,
       'TOPIX500' AS index_name
FROM body
WHERE regexp_matches(code, '^[0-9]{4}$')
  AND regexp_matches(tier, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
  AND TRY_CAST(tier AS DOUBLE) IN (1, 2, 4)
QUALIFY row_number() OVER (PARTITION BY sheet_id, code ORDER BY row_pos) = 1
"""

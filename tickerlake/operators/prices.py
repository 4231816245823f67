"""Daily bars: cleaning landed deliveries and describing their quality.

A bar delivery (one ``load_id``) re-sends a stretch of one ticker's history,
so the same (ticker, date) arrives many times, sometimes revised.  Cleaning
keeps exactly one bar per key: the one from the latest delivery.

Scale: the choice of the latest delivery is an aggregation keyed by
(ticker, date) with a map-side partial step, so a ticker that is re-fetched
far more often than the rest (one may hold a large share of all raw rows)
spreads over as many keys as it has trading days and collapses before the
shuffle.  After cleaning, a ticker holds at most one row per trading day,
which bounds every per-ticker window downstream.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import date_prefix, market_of, nan_to_null

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["ticker", "market", "date", "open", "high", "low", "close", "volume"]


def typed_deliveries(bars: DataFrame) -> DataFrame:
    """Landed bars with a parsed date and NaN read as NULL (all rows kept)."""
    return bars.select(
        "load_id", "ticker", "bar_time", "fetched_at",
        date_prefix("bar_time").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
    )


def valid_deliveries(bars: DataFrame) -> DataFrame:
    """Rows a clean bar can come from: a valid date and a present close."""
    return typed_deliveries(bars).where(F.col("date").isNotNull() & F.col("close").isNotNull())


RANKED_COLUMNS = ["close", "volume", "open", "high", "low"]


def _delivery_rank(columns: Collection[str] = PRICE_COLUMNS) -> Column:
    # Latest load first (fetched_at, then load_id), then the greatest bar_time
    # text, then the greatest close, volume and open; NULL sorts lowest in a
    # struct comparison.  high and low only make the choice total.  Bars of one
    # date share the first ten characters of bar_time.  Rows that tie up to the
    # last of ``columns`` are alike in all of them, so what follows can be left out.
    last = max(RANKED_COLUMNS.index(c) for c in columns)
    return F.struct("fetched_at", "load_id", F.expr("substring(bar_time, 11)").alias("time"), *RANKED_COLUMNS[:last + 1])


def normalise_prices(bars: DataFrame, columns: Collection[str] = PRICE_COLUMNS) -> DataFrame:
    """One typed bar per (ticker, date) from the latest delivery.

    Output columns: ticker, market, date, open, high, low, close, volume
    (bigint).  Tickers are kept as delivered, prices are not rescaled.

    ``columns`` names the wanted ones of open to volume.  Whole bars are sorted
    and shuffled to find the latest, so each column left out saves time and memory.
    """
    best = (valid_deliveries(bars)
            .groupBy("ticker", "date")
            .agg(F.max(_delivery_rank(columns)).alias("b")))
    value = {c: F.col(f"b.{c}") for c in PRICE_COLUMNS} | {"volume": F.col("b.volume").try_cast("bigint")}
    return best.select("ticker", market_of("ticker").alias("market"), "date",
                       *[value[c].alias(c) for c in PRICE_COLUMNS if c in columns])


def prices_in_range(prices: DataFrame, start: str | Column = "1990-01-01",
                    end: str | Column | None = None) -> DataFrame:
    """Clean bars with start <= date <= end (both inclusive).

    ``end`` is the run date and must be passed explicitly (a date string or a
    date Column); an end before start gives no rows.
    """
    if end is None:
        raise ValueError("pass the end date (the run date) explicitly")

    def as_date(x):
        return x if isinstance(x, Column) else F.to_date(F.lit(x))

    return prices.where(F.col("date").between(as_date(start), as_date(end)))


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per delivered ticker: counts of each kind of defect in the landed bars.

    A key was delivered or revised more than once if some column has two values,
    so no distinct values are kept or shuffled.  One scan and three aggregation levels, each with a map-side partial step:
    identical rows collapse first (their multiplicity gives the duplicates),
    then (ticker, date) gives the per-key counts, then ticker.  No ticker is
    gathered into one task whole.
    """
    raw = ["load_id", "ticker", "bar_time", "open", "high", "low", "close", "volume", "fetched_at"]
    copies = bars.groupBy(*raw).agg(F.count(F.lit(1)).alias("n"))
    typed = copies.select("ticker", "load_id", "n", date_prefix("bar_time").alias("date"),
                          *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS])
    close, n = F.col("close"), F.col("n")
    bad_range = (F.col("high").isNotNull() & F.col("low").isNotNull() & close.isNotNull()
                 & ((F.col("high") < F.col("low")) | (close < F.col("low")) | (close > F.col("high"))))
    present = F.count(close)

    def varies(c: str) -> Column:
        """Whether rows with a close differ in ``c``, where NULL equals NULL."""
        value = F.when(close.isNotNull(), F.col(c))
        return F.coalesce(F.min(value) != F.max(value), F.lit(False)) | ~F.count(value).isin(F.lit(0), present)

    per_key = typed.groupBy("ticker", "date").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("duplicate_rows"),
        F.sum(F.when(close.isNull(), n).otherwise(0)).alias("null_close"),
        F.sum(F.when(F.col("volume").isNull(), n).otherwise(0)).alias("null_volume"),
        F.sum(F.when(bad_range, n).otherwise(0)).alias("bad_range"),
        F.coalesce(F.min("load_id") != F.max("load_id"), F.lit(False)).alias("redelivered"),
        reduce(or_, [varies(c) for c in PRICE_COLUMNS]).alias("revised"))
    valid = F.col("date").isNotNull()
    out = per_key.groupBy("ticker").agg(
        F.sum("rows").alias("rows"),
        F.sum("duplicate_rows").alias("duplicate_rows"),
        F.sum(F.when(~valid, F.col("rows")).otherwise(0)).alias("bad_date"),
        F.sum("null_close").alias("null_close"),
        F.sum("null_volume").alias("null_volume"),
        F.sum("bad_range").alias("bad_range"),
        F.count_if(valid).alias("keys"),
        F.count_if(valid & F.col("redelivered")).alias("redelivered_keys"),
        F.count_if(valid & F.col("revised")).alias("revised_keys"))
    return out.select("ticker", *[F.col(c).cast("bigint").alias(c) for c in (
        "rows", "duplicate_rows", "bad_date", "null_close", "null_volume", "bad_range", "keys",
        "redelivered_keys", "revised_keys")])


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Keys whose deliveries disagree: first and kept close, spread of closes.

    Only valid rows (date parsed, close present) count.  One aggregation keyed
    by (ticker, date) computes every column, the kept row being the same
    choice ``normalise_prices`` makes.  The few loads and versions of a key are
    kept as sets: distinct counts would sort and shuffle three copies of each row.
    """
    v = valid_deliveries(bars)
    # Adding zero makes -0.0 and 0.0 one value.
    version = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) for c in PRICE_COLUMNS])
    agg = v.groupBy("ticker", "date").agg(
        F.size(F.collect_set("load_id")).alias("loads"),
        F.size(F.collect_set(version)).alias("versions"),
        F.min(F.struct("fetched_at", "load_id", "close")).alias("first"),
        F.max(_delivery_rank()).alias("kept"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return (agg.where(F.col("versions") >= 2)
            .select("ticker", "date",
                    F.col("loads").cast("bigint").alias("loads"),
                    F.col("versions").cast("bigint").alias("versions"),
                    F.col("first.close").alias("first_close"),
                    F.col("kept.close").alias("final_close"),
                    "min_close", "max_close"))


def ticker_coverage(prices: DataFrame) -> DataFrame:
    """Span, bar count and the largest calendar gap of each clean history."""
    w = Window.partitionBy("ticker").orderBy("date")
    gaps = prices.select("ticker", "market", "date",
                         F.datediff("date", F.lag("date").over(w)).alias("gap"))
    return gaps.groupBy("ticker").agg(
        F.first("market").alias("market"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def load_summary(prices: DataFrame) -> DataFrame:
    """Rows, exact distinct tickers and date span per market plus ALL.

    The market is a function of the ticker, so markets hold disjoint ticker
    sets and the ALL row is the sum of the (at most two) market rows.  The
    ALL row comes from a global aggregate, so it exists even on empty input.
    """
    per_market = prices.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    overall = per_market.agg(
        F.lit("ALL").alias("market"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("tickers"), F.lit(0)).cast("bigint").alias("tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    return per_market.unionByName(overall)


def panel_to_bars(panel: DataFrame, tickers: list[str], date_col: str = "Date") -> DataFrame:
    """Reshape a wide panel (one row per date, one struct column per ticker
    with open, high, low, close, volume) back into long daily bars.

    Requested tickers absent from the panel are skipped.  NULL fields stay NULL;
    rows whose struct or close is NULL are dropped.  A panel has thousands of
    columns, so they are named in one expression and not built one by one.
    """
    # Columns are taken by position: tickers that differ only in case (1001.T
    # and 1001.t) are distinct columns, but name lookup ignores case.
    position = {name: i for i, name in enumerate(panel.columns)}
    present = [t for t in tickers if t in position]
    if not present:
        schema = "ticker string, market string, date date, open double, high double, low double, " \
                 "close double, volume bigint"
        return panel.sparkSession.createDataFrame([], schema)
    safe = panel.toDF(*[f"c{i}" for i in range(len(panel.columns))])
    bars = F.expr(f"array({', '.join(f'c{position[t]}' for t in present)})")
    # The array is made before it is exploded: so the thousands of renamed columns
    # drop out of the plan, whose rules take a time quadratic in them.
    dates = safe.select(F.to_date(F.col(f"c{position[date_col]}")).alias("date"), bars.alias("bars"))
    long = dates.select("date", F.posexplode("bars").alias("place", "bar"))
    names = panel.sparkSession.createDataFrame(list(enumerate(present)), "place int, ticker string")
    return (long.where(F.col("bar").isNotNull() & F.col("bar.close").isNotNull()).join(F.broadcast(names), "place")
            .select("ticker", market_of("ticker").alias("market"), "date",
                    *[F.col(f"bar.{c}").alias(c) for c in ("open", "high", "low", "close")],
                    F.col("bar.volume").try_cast("bigint").alias("volume")))


# --- the same results stated in SQL (DuckDB, landed tables as views) ---------
# Independent statements of what the cleaning and reporting jobs return; the
# tests compare the Spark jobs with them.

TYPED_BARS_SQL = """
WITH typed AS (
  SELECT ticker, load_id, bar_time, fetched_at,
         CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS volume
  FROM price_bars
)
"""

CLEAN_BARS_SQL = TYPED_BARS_SQL + """,
clean AS (
  SELECT ticker, CASE WHEN ticker LIKE '%.T' THEN 'JP' ELSE 'US' END AS market, date,
         open, high, low, close, CAST(trunc(volume) AS BIGINT) AS volume
  FROM typed
  WHERE date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY fetched_at DESC, load_id DESC, bar_time DESC, close DESC NULLS LAST,
             volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST) = 1
)
"""

PRICES_NORMALISE_SQL = CLEAN_BARS_SQL + "SELECT * FROM clean"

PRICES_IN_RANGE_SQL = CLEAN_BARS_SQL + """
SELECT * FROM clean WHERE date BETWEEN DATE '1990-01-01' AND current_date
"""

LOAD_SUMMARY_SQL = CLEAN_BARS_SQL + """
SELECT market, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY market
UNION ALL
SELECT 'ALL', count(*), count(DISTINCT ticker), min(date), max(date) FROM clean
"""

TICKER_COVERAGE_SQL = CLEAN_BARS_SQL + """
SELECT ticker, any_value(market) AS market, min(date) AS first_date, max(date) AS last_date,
       count(*) AS bars, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT ticker, market, date,
             date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap
      FROM clean)
GROUP BY ticker
"""

BAR_REVISIONS_SQL = TYPED_BARS_SQL + """,
valid AS (SELECT * FROM typed WHERE date IS NOT NULL AND close IS NOT NULL),
kept AS (
  SELECT ticker, date, close AS final_close FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY fetched_at DESC, load_id DESC, bar_time DESC, close DESC NULLS LAST,
             volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST) = 1),
first AS (
  SELECT ticker, date, close AS first_close FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, load_id) = 1),
agg AS (
  SELECT ticker, date, count(DISTINCT load_id) AS loads,
         count(DISTINCT (open, high, low, close, volume)) AS versions,
         min(close) AS min_close, max(close) AS max_close
  FROM valid GROUP BY ticker, date)
SELECT a.ticker, a.date, a.loads, a.versions, f.first_close, k.final_close, a.min_close, a.max_close
FROM agg a JOIN first f USING (ticker, date) JOIN kept k USING (ticker, date)
WHERE a.versions >= 2
"""

BAR_QUALITY_REPORT_SQL = TYPED_BARS_SQL + """,
per_ticker AS (
  SELECT ticker, count(*) AS rows,
         count(*) FILTER (WHERE date IS NULL) AS bad_date,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         count(*) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND (high < low OR close < low OR close > high)) AS bad_range
  FROM typed GROUP BY ticker),
dup AS (
  SELECT ticker, sum(n - 1) AS duplicate_rows
  FROM (SELECT ticker, count(*) AS n FROM price_bars
        GROUP BY load_id, ticker, bar_time, open, high, low, close, volume, fetched_at)
  GROUP BY ticker),
per_key AS (
  SELECT ticker, count(*) AS keys,
         count(*) FILTER (WHERE loads >= 2) AS redelivered_keys,
         count(*) FILTER (WHERE versions >= 2) AS revised_keys
  FROM (SELECT ticker, date, count(DISTINCT load_id) AS loads,
               count(DISTINCT CASE WHEN close IS NOT NULL THEN (open, high, low, close, volume) END)
                 AS versions
        FROM typed WHERE date IS NOT NULL GROUP BY ticker, date)
  GROUP BY ticker)
SELECT p.ticker, p.rows, coalesce(d.duplicate_rows, 0) AS duplicate_rows, p.bad_date, p.null_close,
       p.null_volume, p.bad_range, coalesce(k.keys, 0) AS keys,
       coalesce(k.redelivered_keys, 0) AS redelivered_keys, coalesce(k.revised_keys, 0) AS revised_keys
FROM per_ticker p LEFT JOIN dup d USING (ticker) LEFT JOIN per_key k USING (ticker)
"""

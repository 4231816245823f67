"""Oil prices and index levels: the macro side of the data foundation.

* ``series_observations`` expands JSON series payloads (one landed download
  per row) into typed observations with ``from_json`` + ``posexplode``; a
  body that is not JSON, or has no observation array, yields nothing.
* ``oil_prices`` keeps, per date and series, the value of the latest payload
  that has one, and full-outer-joins WTI and Brent on date.
* ``index_levels`` turns daily index bars into ``sector_indices`` rows, tagged
  either with fixed tags (the headline index) or from a series catalog.
* ``sector_weights`` reads TOPIX-17 weight sheets (weights, not levels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import ascii_number, date_prefix, nan_to_null, ustrip
from tickerlake.functions.joins import sized_broadcast

OIL_COLUMNS = ["date", "wti", "brent"]
SECTOR_INDEX_COLUMNS = ["date", "market", "sector", "index_value", "source"]

# Series id of WTI spot; every other oil series feeds the brent column.
WTI_SERIES = "OILWTI_D"
# Series of the headline Japanese index in index_bars.
HEADLINE_SERIES = "IDX_JP225"

_OBS_SCHEMA = "observations: array<struct<date:string, value:string>>"
# A body is read as the only element of an array, so that text after it makes
# it invalid; the other options turn off what JSON itself does not allow.
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def series_observations(payloads: DataFrame) -> DataFrame:
    """One typed row per observation of every readable payload."""
    parsed = payloads.select(
        "payload_id", "series_id", "fetched_at",
        F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{_OBS_SCHEMA}>>", _STRICT_JSON).alias("all"))
    parsed = parsed.where(F.size("all") == 1).withColumn("j", F.col("all")[0])
    obs = parsed.select("payload_id", "series_id", "fetched_at",
                        F.posexplode(F.col("j.observations")).alias("pos", "o"))
    return (obs.select(
        "payload_id",
        (F.col("pos") + 1).cast("int").alias("obs_pos"),
        "series_id", "fetched_at",
        F.when(F.col("series_id") == WTI_SERIES, "wti").otherwise("brent").alias("column"),
        date_prefix(F.col("o.date")).alias("date"),
        ascii_number(F.col("o.value")).alias("value"))
        .where(F.col("date").isNotNull()))


def _latest_value(obs: DataFrame, column: str) -> DataFrame:
    # Per date: the value of the latest payload (fetched_at, payload_id) that
    # carries a value; NULL when no payload does.  Dates with only NULLs stay.
    ranked = F.when(F.col("value").isNotNull(), F.struct("fetched_at", "payload_id", "value"))
    return (obs.where(F.col("column") == column)
            .groupBy("date")
            .agg(F.max(ranked).alias("v"))
            .select("date", F.col("v.value").alias(column)))


def oil_prices(observations: DataFrame) -> DataFrame:
    """Daily WTI and Brent; a date on one side only has NULL on the other.

    Both sides are aggregated by date, so the full outer join reuses their
    hash partitioning and adds no shuffle.
    """
    wti = _latest_value(observations, "wti")
    brent = _latest_value(observations, "brent")
    return wti.join(brent, "date", "full").select(*OIL_COLUMNS).orderBy("date")


def _clean_index_bars(bars: DataFrame) -> DataFrame:
    return (bars.select("series", date_prefix("bar_date").alias("date"),
                        nan_to_null("close").alias("close"))
            .where(F.col("date").isNotNull() & F.col("close").isNotNull()))


def headline_index(bars: DataFrame, series: str = HEADLINE_SERIES, market: str = "JP",
                   sector: str = "Nikkei225", source: str = "yfinance") -> DataFrame:
    """The headline index history with fixed tags, one row per date."""
    clean = _clean_index_bars(bars.where(F.col("series") == series))
    one = clean.groupBy("date").agg(F.max("close").alias("index_value"))
    return one.select("date", F.lit(market).alias("market"), F.lit(sector).alias("sector"),
                      "index_value", F.lit(source).alias("source"))


def catalog_index_history(bars: DataFrame, catalog: DataFrame,
                          exclude: tuple[str, ...] = (HEADLINE_SERIES,)) -> DataFrame:
    """Every catalogued series except ``exclude``, tagged from the catalog.

    The catalog is a small, fixed list of series; it is broadcast behind a
    row-count check.  Series absent from the catalog are ignored.
    """
    cat = sized_broadcast(catalog.where(~F.col("series").isin(*exclude))
                          .select("series", "market", "sector", "source"))
    clean = _clean_index_bars(bars.where(~F.col("series").isin(*exclude)))
    tagged = clean.join(cat, "series")
    one = (tagged.groupBy("market", "sector", "date")
           .agg(F.max(F.struct("close", "series", "source")).alias("b")))
    return one.select("date", "market", "sector", F.col("b.close").alias("index_value"),
                      F.col("b.source").alias("source"))


def sector_weights(sheet: DataFrame, market: str = "JP", source: str = "JPX") -> DataFrame:
    """TOPIX-17 weight sheet rows as ``sector_indices`` rows dated ``as_of``.

    label = first cell stripped; labels that are empty, 'nan', 'None' or only
    digits once dots are removed are dropped.  value = the first later cell
    that is ASCII decimal text above zero.  Per (as_of, label) the greatest
    sheet_id, then row_pos, wins.
    """
    label = ustrip(F.get(F.col("cells"), 0))
    rest = F.slice(F.col("cells"), 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    numbers = F.transform(rest, ascii_number)
    value = F.get(F.filter(numbers, lambda x: x > 0), 0)
    rows = (sheet.select("sheet_id", "row_pos", "as_of", label.alias("label"), value.alias("value"))
            .where(F.col("label").isNotNull() & (F.col("label") != "")
                   & ~F.col("label").isin("nan", "None")
                   & ~F.regexp_replace("label", r"\.", "").rlike("^[0-9]*$")
                   & F.col("value").isNotNull()))
    best = (rows.groupBy("as_of", "label")
            .agg(F.max(F.struct("sheet_id", "row_pos", "value")).alias("b")))
    return best.select(F.col("as_of").alias("date"), F.lit(market).alias("market"),
                       F.col("label").alias("sector"), F.col("b.value").alias("index_value"),
                       F.lit(source).alias("source"))


# --- the same results stated in SQL (DuckDB, landed tables as views) ---------

_ASCII_NUMBER_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

SERIES_OBSERVATIONS_SQL = f"""
WITH arr AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN json_valid(body)
              THEN from_json(json_extract(body, '$.observations'),
                             '[{{"date": "VARCHAR", "value": "VARCHAR"}}]') END AS obs
  FROM series_payloads),
rows AS (
  SELECT payload_id, series_id, fetched_at, unnest(obs) AS o, generate_subscripts(obs, 1) AS obs_pos
  FROM arr WHERE obs IS NOT NULL)
SELECT payload_id, CAST(obs_pos AS INTEGER) AS obs_pos, series_id, fetched_at,
       CASE WHEN series_id = 'OILWTI_D' THEN 'wti' ELSE 'brent' END AS "column",
       CAST(try_strptime(substr(o.date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN regexp_matches(o.value, {_ASCII_NUMBER_SQL}) THEN TRY_CAST(o.value AS DOUBLE) END AS value
FROM rows
WHERE try_strptime(substr(o.date, 1, 10), '%Y-%m-%d') IS NOT NULL
"""

OIL_PRICES_SQL = f"""
WITH obs AS ({SERIES_OBSERVATIONS_SQL}),
pick AS (
  SELECT date, "column",
         arg_max(value, (fetched_at, payload_id)) FILTER (WHERE value IS NOT NULL) AS v
  FROM obs GROUP BY date, "column")
SELECT date, max(v) FILTER (WHERE "column" = 'wti') AS wti,
       max(v) FILTER (WHERE "column" = 'brent') AS brent
FROM pick GROUP BY date ORDER BY date
"""

HEADLINE_INDEX_SQL = """
SELECT CAST(try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') AS DATE) AS date, 'JP' AS market,
       'Nikkei225' AS sector, max(close) AS index_value, 'yfinance' AS source
FROM index_bars
WHERE series = 'IDX_JP225' AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL
  AND close IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) = 'nan'
GROUP BY 1
"""

CATALOG_HISTORY_SQL = """
SELECT CAST(try_strptime(substr(b.bar_date, 1, 10), '%Y-%m-%d') AS DATE) AS date, c.market, c.sector,
       max(b.close) AS index_value, any_value(c.source) AS source
FROM index_bars b JOIN index_catalog c ON b.series = c.series
WHERE b.series <> 'IDX_JP225' AND try_strptime(substr(b.bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL
  AND b.close IS NOT NULL AND NOT lower(CAST(b.close AS VARCHAR)) = 'nan'
GROUP BY 1, 2, 3
"""

SECTOR_WEIGHTS_SQL = f"""
WITH rows AS (
  SELECT sheet_id, row_pos, as_of,
         regexp_replace(cells[1], '^\\s+|\\s+$', '', 'g') AS label,
         list_filter(list_transform(cells[2:],
                       lambda x: CASE WHEN regexp_matches(x, {_ASCII_NUMBER_SQL}) THEN TRY_CAST(x AS DOUBLE) END),
                     lambda x: x > 0)[1] AS value
  FROM weight_sheet)
SELECT as_of AS date, 'JP' AS market, label AS sector,
       arg_max(value, (sheet_id, row_pos)) AS index_value, 'JPX' AS source
FROM rows
WHERE label IS NOT NULL AND label <> '' AND label NOT IN ('nan', 'None')
  AND NOT regexp_matches(replace(label, '.', ''), '^[0-9]*$') AND value IS NOT NULL
GROUP BY as_of, label
"""

"""Technical indicators over each ticker's clean daily history.

Windows count bars (not calendar days), include the current bar and give NULL
until they hold the full number of values.  Where only some of moving means,
bands, volume ratio and turnover are wanted, they are window aggregates that
stay in the JVM.  Wilder's RSI and the MACD exponential averages are recursive,
so they run in one grouped Arrow pass per ticker.  The full set of indicators
comes from that pass alone: a sliding window aggregate meets each bar once for
every frame that holds it, which arrays do hundreds of times faster, with the
same sums in the same order.  A ticker's clean history holds at most one row per
trading day (under 10,000 rows for 40 years), so a group always fits in a
worker; the number of groups grows with the number of tickers.

The grouped pass is hash-partitioned by ticker, like window expressions before
it, so indicators cost one shuffle after cleaning.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerlake.operators.prices import CLEAN_BARS_SQL

MA_LENGTHS = (5, 20, 50, 200)
INDICATOR_COLUMNS = ["ticker", "date", "ma5", "ma20", "ma50", "ma200", "rsi14", "macd",
                     "macd_signal", "bb_upper", "bb_lower", "volume_ratio"]


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def _frame(n: int):
    return by_ticker().rowsBetween(1 - n, 0)


def full_window_mean(c: Column | str, n: int) -> Column:
    """Mean over the current bar and the n - 1 before it; NULL unless all n
    values are present."""
    col = F.col(c) if isinstance(c, str) else c
    f = _frame(n)
    return F.when(F.count(col).over(f) == n, F.avg(col).over(f))


def moving_average_columns(lengths=MA_LENGTHS) -> list[Column]:
    """Moving means of close, ma<n>.

    Each is a mean over its own frame: differences of running sums would be
    cheaper, but lose small prices beside large ones.
    """
    return [full_window_mean("close", n).alias(f"ma{n}") for n in lengths]


def bollinger_columns(n: int = 20, k: float = 2.0) -> list[Column]:
    f = _frame(n)
    full = F.count("close").over(f) == n
    mean = F.avg("close").over(f)
    sd = F.stddev_pop("close").over(f)
    return [F.when(full, mean + k * sd).alias("bb_upper"),
            F.when(full, mean - k * sd).alias("bb_lower")]


def volume_ratio_column(n: int = 20) -> Column:
    """Volume over the n-bar mean volume including today; NULL when today's
    volume is NULL, the window lacks n volumes, or the mean is zero."""
    f = _frame(n)
    vol = F.col("volume").cast("double")
    full = (F.count(vol).over(f) == n) & vol.isNotNull()
    return F.when(full, F.try_divide(vol, F.avg(vol).over(f))).alias("volume_ratio")


def turnover_column(n: int = 20) -> Column:
    """Mean of close * volume over n bars; NULL unless all n products exist."""
    return full_window_mean(F.col("close") * F.col("volume").cast("double"), n).alias(f"turnover{n}")


# --- recursive indicators (grouped Arrow pass) ---------------------------

RSI_LENGTH = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


# The running averages behind RSI (gain, loss) and MACD (fast, slow, signal).
AVERAGES = ["gain", "loss", "fast", "slow", "signal"]


def _smoothed(x: np.ndarray, alpha: float, last: float | None = None) -> np.ndarray:
    """Exponential average, seeded with the first value or going on from ``last``."""
    if last is None:
        return pd.Series(x).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    return pd.Series(np.concatenate([[last], x])).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def running_averages(close: np.ndarray, base: float, before: float | None = None,
                     last: dict[str, float] | None = None) -> dict[str, np.ndarray]:
    """The averages at every bar, NaN where RSI has none yet.

    ``base`` is the ticker's first close.  To go on after stored bars, pass the
    close ``before`` and the ``last`` averages; the results are those of one run
    over all bars, to the last bit.

    Wilder's averages are seeded with the mean of the first n changes, then
    G = ((n - 1) G + gain) / n.  MACD runs on close minus the first close: the
    offset cancels in the difference of two averages, keeps magnitudes small,
    and makes a constant close give exactly zero.
    """
    n, last = RSI_LENGTH, last or {}
    change = np.diff(close) if before is None else np.diff(np.concatenate([[before], close]))
    found = {}
    for name, x in (("gain", np.maximum(change, 0.0)), ("loss", np.maximum(-change, 0.0))):
        if before is not None:
            found[name] = _smoothed(x, 1.0 / n, last[name])
        elif len(x) < n:
            found[name] = np.full(len(close), np.nan)
        else:
            seeded = np.concatenate([[x[:n].mean()], x[n:]])
            found[name] = np.concatenate([np.full(n, np.nan), _smoothed(seeded, 1.0 / n)])
    for name, span in (("fast", MACD_FAST), ("slow", MACD_SLOW)):
        found[name] = _smoothed(close - base, 2.0 / (span + 1), last.get(name))
    found["signal"] = _smoothed(found["fast"] - found["slow"], 2.0 / (MACD_SIGNAL + 1), last.get("signal"))
    return found


def recursive_values(averages: dict[str, np.ndarray], known_bars: int = 0) -> list[np.ndarray]:
    """RSI, MACD and its signal from their averages.

    RSI is 100 G / (G + L), or 50 when both are zero.  MACD is shown from bar
    ``MACD_SLOW`` and its signal ``MACD_SIGNAL`` - 1 bars later, counting those
    ``known_bars`` that came before.
    """
    gain, loss = averages["gain"], averages["loss"]
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.clip(np.where(gain + loss == 0.0, 50.0, 100.0 * gain / (gain + loss)), 0.0, 100.0)
    bar = np.arange(len(gain)) + known_bars + 1
    return [rsi, np.where(bar >= MACD_SLOW, averages["fast"] - averages["slow"], np.nan),
            np.where(bar >= MACD_SLOW + MACD_SIGNAL - 1, averages["signal"], np.nan)]


RECURSIVE_FIELDS = [StructField("rsi14", DoubleType()), StructField("macd", DoubleType()),
                    StructField("macd_signal", DoubleType())]


def _recursive_group(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("date")
    close = bars["close"].to_numpy()
    for name, values in zip([f.name for f in RECURSIVE_FIELDS], recursive_values(running_averages(close, close[0]))):
        bars = bars.append_column(name, pa.array(values, from_pandas=True))
    return bars


def with_recursive_indicators(prices: DataFrame) -> DataFrame:
    """Add rsi14, macd and macd_signal, one Arrow group per ticker.

    Only ``close`` becomes a numpy array.  All input columns pass through as
    they are, so window expressions can follow on the same partitioning
    without joining back.
    """
    schema = StructType(list(prices.schema.fields) + RECURSIVE_FIELDS)
    return prices.groupBy("ticker").applyInArrow(_recursive_group, schema=schema)


# --- windows over arrays -------------------------------------------------

WINDOW_COLUMNS = [*[f"ma{n}" for n in MA_LENGTHS], "bb_upper", "bb_lower", "volume_ratio", "turnover20"]


class Series:
    """One column of a ticker's bars in order of date: numbers, and which are NULL."""

    def __init__(self, values: np.ndarray, null: np.ndarray):
        self.values, self.null = values, null

    @staticmethod
    def of(column: pa.ChunkedArray) -> Series:
        column = column.cast(pa.float64(), safe=False)
        return Series(column.to_numpy(), column.is_null().to_numpy())

    def to_arrow(self) -> pa.Array:
        return pa.array(self.values, mask=self.null)

    def lag(self, n: int) -> Series:
        """The value ``n`` bars earlier."""
        n = min(n, len(self.values))
        kept = len(self.values) - n
        return Series(np.concatenate([np.zeros(n), self.values[:kept]]), np.concatenate([np.ones(n, bool), self.null[:kept]]))

    def _full(self, n: int, found: np.ndarray) -> Series:
        """``found`` holds one value for each window of ``n`` bars; NULL where one lacks a value."""
        nulls = np.concatenate([[0], np.cumsum(self.null)])
        before = np.zeros(n - 1)
        return Series(np.concatenate([before, found]), np.concatenate([before == 0, nulls[n:] != nulls[:-n]]))

    def mean(self, n: int) -> Series:
        """Means of ``n`` bars, each summed from its first bar to its last."""
        windows = len(self.values) - n + 1
        if windows < 1:
            return self.lag(len(self.values))
        total = np.zeros(windows)
        for i in range(n):
            total += self.values[i:i + windows]
        return self._full(n, total / n)

    def deviation(self, n: int) -> Series:
        """Population standard deviations of ``n`` bars, by running means."""
        windows = len(self.values) - n + 1
        if windows < 1:
            return self.lag(len(self.values))
        mean, squares = np.zeros(windows), np.zeros(windows)
        for i in range(n):
            delta = self.values[i:i + windows] - mean
            step = delta / (i + 1)
            mean += step
            squares += delta * (delta - step)
        return self._full(n, np.sqrt(squares / n))


def window_values(close: Series, volume: Series, n: int = 20, k: float = 2.0) -> dict[str, Series]:
    """``WINDOW_COLUMNS`` for the bars of one ticker."""
    with np.errstate(all="ignore"):
        found = {f"ma{length}": close.mean(length) for length in MA_LENGTHS}
        middle, spread = close.mean(n), close.deviation(n)
        usual = volume.mean(n)
        none = usual.null | (usual.values == 0)
        return found | {
            "bb_upper": Series(middle.values + k * spread.values, middle.null),
            "bb_lower": Series(middle.values - k * spread.values, middle.null),
            "volume_ratio": Series(np.divide(volume.values, usual.values, where=~none, out=np.zeros(len(none))), none),
            "turnover20": Series(close.values * volume.values, close.null | volume.null).mean(n)}


# --- assembled outputs ---------------------------------------------------

def moving_averages(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "date", *moving_average_columns())


def bollinger_bands(prices: DataFrame) -> DataFrame:
    bands = prices.select("ticker", "date", *bollinger_columns())
    return bands.select("ticker", "date", "bb_upper", "bb_lower")


def volume_ratio(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "date", volume_ratio_column()).select(
        "ticker", "date", "volume_ratio")


def rsi14(prices: DataFrame) -> DataFrame:
    return with_recursive_indicators(prices.select("ticker", "date", "close")).select(
        "ticker", "date", "rsi14")


def macd(prices: DataFrame) -> DataFrame:
    return with_recursive_indicators(prices.select("ticker", "date", "close")).select(
        "ticker", "date", "macd", "macd_signal")


# The earlier values that votes look back at: column, its source, bars back.
EARLIER = {"_close_1": ("close", 1), "_close_20": ("close", 20), "_ma50_1": ("ma50", 1), "_ma200_1": ("ma200", 1)}


def _indicator_group(bars: pa.Table) -> pa.Table:
    bars = _recursive_group(bars)
    close = Series.of(bars["close"])
    found = window_values(close, Series.of(bars["volume"]))
    earlier = {name: {"close": close, **found}[source].lag(n) for name, (source, n) in EARLIER.items()}
    for name, series in {**found, **earlier}.items():
        bars = bars.append_column(name, series.to_arrow())
    return bars


def indicator_bars(prices: DataFrame, keep: Collection[str] | None = None) -> DataFrame:
    """Every clean bar with its indicator columns.

    This is the shared frame for indicators, votes, scores and screens.  It
    also has the ``EARLIER`` values, so what looks back at them needs no window.
    Window expressions computed on ``prices`` before share its one shuffle.

    ``keep`` names the wanted columns, of the bars and of the indicators; all
    by default.  Spark cannot tell what a grouped pass leaves unused, and most
    of its time goes into moving columns to Python and back.
    """
    added = [StructField(name, DoubleType()) for name in [*WINDOW_COLUMNS, *EARLIER]]
    fields = list(prices.schema.fields) + RECURSIVE_FIELDS + added
    if keep is not None:
        prices = prices.select(*[c for c in prices.columns if c in keep or c in ("ticker", "date", "close", "volume")])
        fields = [f for f in fields if f.name in keep]
    names = [f.name for f in fields]
    return prices.groupBy("ticker").applyInArrow(
        lambda bars: _indicator_group(bars).select(names), schema=StructType(fields))


def indicators(prices: DataFrame) -> DataFrame:
    """The stored ``indicators`` table: one row per clean bar."""
    return indicator_bars(prices, INDICATOR_COLUMNS).select(*INDICATOR_COLUMNS)


DEFAULT_FLOORS = {"JP": 500000.0, "US": 500000.0}


def liquid_bar(floors: dict[str, float] | None = None, n: int = 20) -> Column:
    """True when a bar's n-bar mean turnover (column ``turnover<n>``) reaches
    its market's floor; NULL turnover or an unknown market never passes."""
    floor = F.lit(None).cast("double")
    for market, value in (floors or DEFAULT_FLOORS).items():
        floor = F.when(F.col("market") == market, F.lit(float(value))).otherwise(floor)
    return F.coalesce(F.col(f"turnover{n}") >= floor, F.lit(False))


def liquidity_filter(prices: DataFrame, floors: dict[str, float] | None = None,
                     n: int = 20) -> DataFrame:
    """Bars whose n-bar mean turnover reaches their market's floor.

    Turnover is computed over all bars before anything is filtered; NULL never
    passes.  Markets without a floor keep nothing.
    """
    t = prices.select("ticker", "market", "date", "close", "volume", turnover_column(n))
    kept = t.where(liquid_bar(floors, n))
    return kept.select("ticker", "market", "date", "close", "volume", f"turnover{n}")


def liquidity_floor_history(prices: DataFrame, n: int = 20, accuracy: int = 10000) -> DataFrame:
    """Turnover quantiles per market and calendar year, so liquidity floors can
    follow the size of each market over time (same sketch as
    ``turnover_quantiles``, grouped by year as well)."""
    col = f"turnover{n}"
    t = (prices.select("market", "date", turnover_column(n))
         .where(F.col(col).isNotNull())
         .select("market", F.year("date").alias("year"), col))
    q = t.groupBy("market", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(col, [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("market", "year", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def turnover_quantiles(prices: DataFrame, n: int = 20, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of n-bar turnover per market.

    ``percentile_approx`` keeps a mergeable sketch per partition, so this is a
    partial aggregation with a rank error of about 1 / accuracy of the count.
    """
    col = f"turnover{n}"
    t = prices.select("market", turnover_column(n)).where(F.col(col).isNotNull())
    q = t.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(col, [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("market", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


# --- the same results stated in SQL (DuckDB, landed tables as views) ---------

def _sql_window(n: int) -> str:
    return f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _sql_full_mean(expr: str, n: int) -> str:
    return f"CASE WHEN count({expr}) {_sql_window(n)} = {n} THEN avg({expr}) {_sql_window(n)} END"


MOVING_AVERAGES_SQL = CLEAN_BARS_SQL + "SELECT ticker, date, " + ", ".join(
    f"{_sql_full_mean('close', n)} AS ma{n}" for n in MA_LENGTHS) + " FROM clean"

BOLLINGER_BANDS_SQL = CLEAN_BARS_SQL + f"""
SELECT ticker, date,
       CASE WHEN count(close) {_sql_window(20)} = 20 THEN avg(close) {_sql_window(20)} + 2 * stddev_pop(close) {_sql_window(20)} END AS bb_upper,
       CASE WHEN count(close) {_sql_window(20)} = 20 THEN avg(close) {_sql_window(20)} - 2 * stddev_pop(close) {_sql_window(20)} END AS bb_lower
FROM clean
"""

VOLUME_RATIO_SQL = CLEAN_BARS_SQL + f"""
SELECT ticker, date,
       CASE WHEN volume IS NOT NULL AND count(volume) {_sql_window(20)} = 20 AND avg(volume) {_sql_window(20)} <> 0 THEN volume / avg(volume) {_sql_window(20)} END
         AS volume_ratio
FROM clean
"""

LIQUIDITY_FILTER_SQL = CLEAN_BARS_SQL + f"""
SELECT ticker, market, date, close, volume, turnover20 FROM (
  SELECT ticker, market, date, close, volume,
         {_sql_full_mean('close * volume', 20)} AS turnover20
  FROM clean)
WHERE turnover20 >= 500000
"""

# Wilder's RSI and MACD as recursive CTEs (one step per bar of each ticker).
RSI14_RAW_SQL = CLEAN_BARS_SQL.replace("WITH typed", "WITH RECURSIVE typed", 1) + """,
numbered AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i,
         greatest(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS gain,
         greatest(lag(close) OVER (PARTITION BY ticker ORDER BY date) - close, 0) AS loss
  FROM clean),
seed AS (
  SELECT ticker, 15 AS i, avg(gain) AS g, avg(loss) AS l
  FROM numbered WHERE i BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
smooth AS (
  SELECT ticker, i, g, l FROM seed
  UNION ALL
  SELECT s.ticker, n.i, (13 * s.g + n.gain) / 14, (13 * s.l + n.loss) / 14
  FROM smooth s JOIN numbered n ON n.ticker = s.ticker AND n.i = s.i + 1)
SELECT n.ticker, n.date,
       CASE WHEN s.i IS NULL THEN NULL WHEN s.g + s.l = 0 THEN 50.0
            ELSE 100 * s.g / (s.g + s.l) END AS rsi14
FROM numbered n LEFT JOIN smooth s ON s.ticker = n.ticker AND s.i = n.i
"""

RSI14_SQL = f"SELECT ticker, date, rsi14 FROM ({RSI14_RAW_SQL})"

MACD_SQL = CLEAN_BARS_SQL.replace("WITH typed", "WITH RECURSIVE typed", 1) + """,
numbered AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i FROM clean),
ema AS (
  SELECT ticker, i, close AS e12, close AS e26, CAST(0.0 AS DOUBLE) AS m, CAST(0.0 AS DOUBLE) AS sig
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT e.ticker, n.i,
         (2.0 / 13) * n.close + (1 - 2.0 / 13) * e.e12,
         (2.0 / 27) * n.close + (1 - 2.0 / 27) * e.e26,
         ((2.0 / 13) * n.close + (1 - 2.0 / 13) * e.e12) - ((2.0 / 27) * n.close + (1 - 2.0 / 27) * e.e26),
         (2.0 / 10) * (((2.0 / 13) * n.close + (1 - 2.0 / 13) * e.e12)
                       - ((2.0 / 27) * n.close + (1 - 2.0 / 27) * e.e26)) + (1 - 2.0 / 10) * e.sig
  FROM ema e JOIN numbered n ON n.ticker = e.ticker AND n.i = e.i + 1)
SELECT n.ticker, n.date, CASE WHEN n.i >= 26 THEN e.m END AS macd,
       CASE WHEN n.i >= 34 THEN e.sig END AS macd_signal
FROM numbered n JOIN ema e ON e.ticker = n.ticker AND e.i = n.i
"""

INDICATORS_SQL = f"""
SELECT ma.ticker, ma.date, ma.ma5, ma.ma20, ma.ma50, ma.ma200, r.rsi14, m.macd, m.macd_signal,
       b.bb_upper, b.bb_lower, v.volume_ratio
FROM ({MOVING_AVERAGES_SQL}) ma
JOIN ({RSI14_SQL}) r USING (ticker, date)
JOIN ({MACD_SQL}) m USING (ticker, date)
JOIN ({BOLLINGER_BANDS_SQL}) b USING (ticker, date)
JOIN ({VOLUME_RATIO_SQL}) v USING (ticker, date)
"""

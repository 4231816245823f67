"""Technical votes, scores, labels and rankings.

Each vote is +1, -1 or 0, and a NULL input votes 0.  Threshold comparisons
use the tolerance of ``tickerlake.functions.compare``.  Screens must be
applied after every window (see ``plans.screener``) so that dropping bars
never shifts a frame.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import approx_ge, approx_gt, approx_le, approx_lt, approx_sign
from tickerlake.operators.prices import CLEAN_BARS_SQL
from tickerlake.operators.indicators import RSI14_RAW_SQL
from tickerlake.operators.indicators import (
    EARLIER,
    bollinger_columns,
    by_ticker,
    indicator_bars,
    moving_average_columns,
    rsi14,
    volume_ratio_column,
)

VOTE_NAMES = ["momentum", "cross", "volume", "rsi", "band"]
DEFAULT_WEIGHTS = {name: 1.0 for name in VOTE_NAMES}


def momentum_vote(n: int = 20, earlier: Column | None = None) -> Column:
    """Sign of close over the close n bars earlier, minus one."""
    earlier = earlier if earlier is not None else F.lag("close", n).over(by_ticker())
    return approx_sign(F.try_divide(F.col("close"), earlier) - 1)


def cross_vote(p50: Column | None = None, p200: Column | None = None) -> Column:
    """+1 when ma50 crosses above ma200, -1 when it crosses below."""
    w = by_ticker()
    p50 = p50 if p50 is not None else F.lag("ma50").over(w)
    p200 = p200 if p200 is not None else F.lag("ma200").over(w)
    present = (F.col("ma50").isNotNull() & F.col("ma200").isNotNull()
               & p50.isNotNull() & p200.isNotNull())
    golden = approx_gt("ma50", "ma200") & approx_le(p50, p200)
    dead = approx_lt("ma50", "ma200") & approx_ge(p50, p200)
    return (F.when(present & golden, 1).when(present & dead, -1).otherwise(0)).cast("int")


def volume_vote(ratio: float = 2.0, previous: Column | None = None) -> Column:
    """Direction of the close change on bars whose volume ratio is high."""
    previous = previous if previous is not None else F.lag("close").over(by_ticker())
    change = F.col("close") - previous
    return (F.when(approx_ge(F.col("volume_ratio"), ratio), approx_sign(change))
            .otherwise(0)).cast("int")


def rsi_vote(low: float = 30.0, high: float = 70.0) -> Column:
    return (F.when(approx_lt("rsi14", low), 1).when(approx_gt("rsi14", high), -1)
            .otherwise(0)).cast("int")


def band_vote() -> Column:
    return (F.when(approx_lt("close", "bb_lower"), 1).when(approx_gt("close", "bb_upper"), -1)
            .otherwise(0)).cast("int")


# What votes are cast from.
VOTE_INPUTS = ("close", "ma50", "ma200", "rsi14", "bb_upper", "bb_lower", "volume_ratio", *EARLIER)


def voted_bars(prices: DataFrame, keep: Collection[str] | None = None) -> DataFrame:
    """Clean bars with every indicator and the five vote columns.

    The grouped pass brings the earlier values that votes look back at, so the
    whole frame is one shuffle by ticker.  ``keep`` names the columns wanted
    beside the votes; all by default.
    """
    bars = indicator_bars(prices, None if keep is None else {*keep, *VOTE_INPUTS})
    return bars.select(
        *[c for c in bars.columns if (not c.startswith("_") if keep is None else c in keep)],
        momentum_vote(earlier=F.col("_close_20")).alias("momentum"),
        cross_vote(F.col("_ma50_1"), F.col("_ma200_1")).alias("cross"),
        volume_vote(previous=F.col("_close_1")).alias("volume_vote"),
        band_vote().alias("band"), rsi_vote().alias("rsi_vote"))


def voted_from_indicators(bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """The same votes from stored indicators, which are not computed again.

    Both frames hold the same tickers' whole histories.
    """
    return bars.select("ticker", "date", "close").join(indicators, ["ticker", "date"]).select(
        "*", momentum_vote().alias("momentum"), cross_vote().alias("cross"), volume_vote().alias("volume_vote"),
        band_vote().alias("band"), rsi_vote().alias("rsi_vote"))


def signal_votes(prices: DataFrame) -> DataFrame:
    v = voted_bars(prices, ["ticker", "date"])
    return v.select("ticker", "date", "momentum", "cross",
                    F.col("volume_vote").alias("volume"), F.col("rsi_vote").alias("rsi"), "band")


def momentum_votes(prices: DataFrame, n: int = 20) -> DataFrame:
    return prices.select("ticker", "date", momentum_vote(n).alias("vote"))


def golden_cross(prices: DataFrame) -> DataFrame:
    """Bars where ma50 crosses ma200: +1 golden, -1 dead, with both means."""
    mas = prices.select("ticker", "date", *moving_average_columns((50, 200)))
    return (mas.select("ticker", "date", cross_vote().alias("vote"), "ma50", "ma200")
            .where(F.col("vote") != 0))


def volume_spikes(prices: DataFrame, ratio: float = 2.0) -> DataFrame:
    r = prices.select("ticker", "date", "close", volume_ratio_column())
    return r.select("ticker", "date", volume_vote(ratio).alias("vote"))


def rsi_votes(prices: DataFrame, low: float = 30.0, high: float = 70.0) -> DataFrame:
    return rsi14(prices).select("ticker", "date", rsi_vote(low, high).alias("vote"))


def band_votes(prices: DataFrame) -> DataFrame:
    b = prices.select("ticker", "date", "close", *bollinger_columns())
    return b.select("ticker", "date", band_vote().alias("vote"))


def technical_score_column(weights: dict[str, float] | None = None) -> Column:
    """Weighted mean of the votes (columns named as ``voted_bars`` makes)."""
    weights = {**DEFAULT_WEIGHTS, **(weights or {})}
    cols = {"momentum": "momentum", "cross": "cross", "volume": "volume_vote",
            "rsi": "rsi_vote", "band": "band"}
    total = float(sum(weights.values()))
    if total == 0:
        raise ValueError("vote weights must not sum to zero")
    expr = sum((F.lit(float(weights[k])) * F.col(cols[k]) for k in VOTE_NAMES), F.lit(0.0))
    return (expr / F.lit(total)).alias("technical_score")


def technical_scores(prices: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    v = voted_bars(prices, ["ticker", "date"])
    return v.select("ticker", "date", technical_score_column(weights))


def final_score_column(weight: float = 0.5) -> Column:
    """Sentiment scales the technical score and never flips its sign."""
    t = F.col("technical_score")
    return (t + F.lit(weight) * F.coalesce(F.col("sentiment_score"), F.lit(0.0)) * F.abs(t)).alias(
        "final_score")


def label_column(cut: float = 0.25) -> Column:
    s = F.col("final_score")
    return (F.when(approx_ge(s, cut), "BUY").when(approx_le(s, -cut), "SELL")
            .otherwise("HOLD")).alias("signal")


def top_picks(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top k tickers per date by final score, ties by ticker.

    ``row_number() <= k`` over a date partition lets Spark insert a
    per-partition group limit before the shuffle, so only k rows per date and
    input partition travel.
    """
    w = Window.partitionBy("date").orderBy(F.col("final_score").desc(), F.col("ticker").asc())
    ranked = scores.select("date", F.row_number().over(w).alias("rank"), "ticker",
                           "final_score", "signal")
    return ranked.where(F.col("rank") <= k).select(
        "date", F.col("rank").cast("int").alias("rank"), "ticker", "final_score", "signal")


# --- the same results stated in SQL (DuckDB, landed tables as views) ---------
# Tolerant comparisons: x > y is x - y > 1e-9, x >= y is x - y >= -1e-9.

def _ma_sql(n: int) -> str:
    w = f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) {w} = {n} THEN avg(close) {w} END"


MOMENTUM_VOTES_SQL = CLEAN_BARS_SQL + """
SELECT ticker, date,
       CASE WHEN r > 1e-9 THEN 1 WHEN r < -1e-9 THEN -1 ELSE 0 END AS vote
FROM (SELECT ticker, date,
             close / nullif(lag(close, 20) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r
      FROM clean)
"""

GOLDEN_CROSS_SQL = CLEAN_BARS_SQL + f""",
ma AS (SELECT ticker, date, {_ma_sql(50)} AS ma50, {_ma_sql(200)} AS ma200 FROM clean),
lagged AS (SELECT *, lag(ma50) OVER (PARTITION BY ticker ORDER BY date) AS p50,
                     lag(ma200) OVER (PARTITION BY ticker ORDER BY date) AS p200 FROM ma)
SELECT ticker, date,
       CASE WHEN ma50 - ma200 > 1e-9 AND p50 - p200 <= 1e-9 THEN 1 ELSE -1 END AS vote,
       ma50, ma200
FROM lagged
WHERE ma50 IS NOT NULL AND ma200 IS NOT NULL AND p50 IS NOT NULL AND p200 IS NOT NULL
  AND ((ma50 - ma200 > 1e-9 AND p50 - p200 <= 1e-9) OR (ma50 - ma200 < -1e-9 AND p50 - p200 >= -1e-9))
"""

VOLUME_SPIKES_SQL = CLEAN_BARS_SQL + """
SELECT ticker, date,
       CASE WHEN ratio - 2 >= -1e-9 AND chg > 1e-9 THEN 1
            WHEN ratio - 2 >= -1e-9 AND chg < -1e-9 THEN -1 ELSE 0 END AS vote
FROM (SELECT ticker, date,
             close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS chg,
             CASE WHEN volume IS NOT NULL
                   AND count(volume) OVER (PARTITION BY ticker ORDER BY date
                                           ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                  THEN volume / nullif(avg(volume) OVER (PARTITION BY ticker ORDER BY date
                                        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) END AS ratio
      FROM clean)
"""

BAND_VOTES_SQL = CLEAN_BARS_SQL + """
SELECT ticker, date,
       CASE WHEN close - lo < -1e-9 THEN 1 WHEN close - hi > 1e-9 THEN -1 ELSE 0 END AS vote
FROM (SELECT ticker, date, close,
             CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_pop(close) OVER w END AS hi,
             CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_pop(close) OVER w END AS lo
      FROM clean
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

RSI_VOTES_SQL = f"""
SELECT ticker, date,
       CASE WHEN rsi14 - 30 < -1e-9 THEN 1 WHEN rsi14 - 70 > 1e-9 THEN -1 ELSE 0 END AS vote
FROM ({RSI14_RAW_SQL})
"""

SIGNAL_VOTES_SQL = CLEAN_BARS_SQL + f""",
m AS ({MOMENTUM_VOTES_SQL}),
c AS ({GOLDEN_CROSS_SQL}),
v AS ({VOLUME_SPIKES_SQL}),
r AS ({RSI_VOTES_SQL}),
b AS ({BAND_VOTES_SQL})
SELECT k.ticker, k.date, m.vote AS momentum, coalesce(c.vote, 0) AS "cross", v.vote AS volume,
       r.vote AS rsi, b.vote AS band
FROM clean k
JOIN m USING (ticker, date) JOIN v USING (ticker, date) JOIN r USING (ticker, date)
JOIN b USING (ticker, date) LEFT JOIN c USING (ticker, date)
"""

TECHNICAL_SCORES_SQL = f"""
SELECT ticker, date,
       (CAST(momentum AS DOUBLE) + "cross" + volume + rsi + band) / 5.0 AS technical_score
FROM ({SIGNAL_VOTES_SQL})
"""

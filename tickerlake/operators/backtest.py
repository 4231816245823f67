"""What stocks earned after signals, picks, votes and news.

A signal of one day can be traded on the next bar at the earliest, so returns
after a signal begin with the close of that bar.  Bars after a given one are
looked up with windows by ticker, on the same partitioning that the
indicators use; everything after that is a partial aggregation down to one
row per date or less.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.indicators import by_ticker
from tickerlake.operators.signals import VOTE_NAMES, top_picks

HORIZONS = (5, 20, 60)
NEWS_HORIZONS = (1, 5)
# A headline's mean sentiment from which it counts as good or bad news.
TONE_CUT = 0.05


def with_later_closes(bars: DataFrame, steps: Sequence[int]) -> DataFrame:
    """``bars`` with ``close_<n>``, the ticker's close n bars later, for each step."""
    return bars.select("*", *[F.lead("close", n).over(by_ticker()).alias(f"close_{n}") for n in steps])


def gain(entry: str, exit_: str) -> Column:
    """Exit over entry minus one; NULL without an exit or a positive entry."""
    return F.when(F.col(entry) > 0, F.col(exit_) / F.col(entry) - 1)


def signal_backtest(scored: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean returns after BUY, SELL and HOLD, beside those of the market.

    ``scored`` has ``market``, ``date``, ``signal`` and the closes after 1 and
    after 1 + h bars for every horizon h.  A row's market return is the mean
    over all rows of its market, date and horizon, whatever their signal.
    """
    outcomes = F.array(*[
        F.struct(F.lit(h).alias("horizon"), gain("close_1", f"close_{1 + h}").alias("gain"),
                 (F.col(f"close_{1 + h}") > F.col("close_1")).alias("hit")) for h in horizons])
    day = ["market", "date", "horizon"]
    days = (scored.select("market", "date", "signal", F.explode(outcomes).alias("o"))
            .select("market", "date", "signal", "o.*").where("gain IS NOT NULL")
            .groupBy(*day, "signal")
            .agg(F.count("*").alias("n"), F.sum("gain").alias("gains"), F.count_if("hit").alias("hits")))
    everyone = Window.partitionBy(*day)
    beside = days.withColumn("market_gain", F.sum("gains").over(everyone) / F.sum("n").over(everyone))
    return (beside.groupBy("market", F.year("date").alias("year"), "signal", "horizon")
            .agg(F.sum("n").alias("rows"), F.sum("gains").alias("gains"), F.sum("hits").alias("hits"),
                 F.sum(F.col("n") * F.col("market_gain")).alias("market_gains"))
            .select("market", "year", "signal", "horizon", F.col("rows").alias("n"),
                    (F.col("gains") / F.col("rows")).alias("mean_return"),
                    (F.col("hits") / F.col("rows")).alias("hit_rate"),
                    (F.col("market_gains") / F.col("rows")).alias("market_return")))


def picks_backtest(scored: DataFrame, k: int = 10) -> DataFrame:
    """Daily and compounded returns of the top ``k`` picks and of all stocks.

    ``scored`` has scores and the closes after 1 and 2 bars.  Days on which no
    pick has a return are left out.  The running products go over one row per
    date.
    """
    earned = scored.select("date", "ticker", "final_score", "signal", gain("close_1", "close_2").alias("gain"))
    everyone = earned.groupBy("date").agg(F.avg("gain").alias("universe_return"))
    picked = (top_picks(earned, k).select("date", "ticker").join(earned, ["date", "ticker"])
              .where("gain IS NOT NULL")
              .groupBy("date").agg(F.count("*").alias("picks"), F.avg("gain").alias("day_return")))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    grown = (picked.join(everyone, "date")
             .withColumn("equity", F.product(F.col("day_return") + 1).over(so_far))
             .withColumn("universe_equity", F.product(F.col("universe_return") + 1).over(so_far)))
    return grown.select("date", "picks", "day_return", "universe_return", "equity", "universe_equity",
                        F.greatest(F.lit(1.0), F.max("equity").over(so_far)).alias("peak_equity"))


def _fit_votes(cells: pd.DataFrame) -> pd.DataFrame:
    """The least-squares fit of one market, from one row per combination of votes."""
    votes = cells[VOTE_NAMES].to_numpy(float)
    train, test = cells["n_train"].to_numpy(float), cells["n_test"].to_numpy(float)
    x = np.column_stack([np.ones(len(votes)), votes])
    used = train > 0
    fit = None
    if used.any() and np.linalg.matrix_rank(x[used]) == x.shape[1]:
        root = np.sqrt(train[used])
        fit = np.linalg.lstsq(x[used] * root[:, None], cells["train_mean"].to_numpy(float)[used] * root)[0]

    def correlation(score: np.ndarray) -> float | None:
        seen = test > 0
        n, s, mean = test[seen], score[seen], cells["test_mean"].to_numpy(float)[seen]
        if not len(n) or np.ptp(s) < 1e-12 or cells["test_min"].min() == cells["test_max"].max():
            return None
        ds, dy = s - np.average(s, weights=n), mean - np.average(mean, weights=n)
        spread = (n * (cells["test_variance"].to_numpy(float)[seen] + dy ** 2)).sum()
        return float((n * ds * dy).sum() / np.sqrt((n * ds ** 2).sum() * spread))

    weights = fit if fit is not None else [None] * x.shape[1]
    return pd.DataFrame([{
        "market": cells["market"].iloc[0], "n_train": int(train.sum()), "n_test": int(test.sum()),
        **dict(zip(["intercept", *VOTE_NAMES], weights)),
        "fitted_correlation": correlation(x @ fit) if fit is not None else None,
        "equal_correlation": correlation(votes.mean(axis=1))}])


def vote_weights(voted: DataFrame, split: str = "2025-01-01") -> DataFrame:
    """Weights for the five votes that fit later returns best, by market.

    ``voted`` has the votes, ``entry`` and ``exit`` closes and ``exit_date``.
    The fit learns from rows whose exit lies before ``split`` and is tested on
    rows dated from ``split`` on; rows between serve neither.  There are at most
    3 ** 5 combinations of votes, so the rows of a market shrink to as many
    means and variances before anything is fitted.
    """
    cut = F.to_date(F.lit(split))
    train, test = F.col("exit_date") < cut, F.col("date") >= cut
    earned = gain("entry", "exit")
    cells = (voted.where(earned.isNotNull())
             .groupBy("market", *VOTE_NAMES)
             .agg(F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test"),
                  F.avg(F.when(train, earned)).alias("train_mean"),
                  F.avg(F.when(test, earned)).alias("test_mean"),
                  F.var_pop(F.when(test, earned)).alias("test_variance"),
                  F.min(F.when(test, earned)).alias("test_min"), F.max(F.when(test, earned)).alias("test_max")))
    columns = ["intercept", *VOTE_NAMES, "fitted_correlation", "equal_correlation"]
    return cells.groupBy("market").applyInPandas(
        _fit_votes, "market string, n_train long, n_test long, " + ", ".join(f"{c} double" for c in columns))


def news_reaction(mentions: DataFrame, bars: DataFrame, tickers: DataFrame,
                  horizons: Sequence[int] = NEWS_HORIZONS) -> DataFrame:
    """How stocks moved after good, bad and neutral headlines about them.

    A ticker's headlines of one UTC day count together.  Returns start from
    its last close before that day and are set beside the mean return of all
    ``tickers`` of its market from the same date.
    """
    mean = F.avg("sentiment")
    news = (mentions.where("published IS NOT NULL")
            .groupBy("ticker", F.to_date("published").alias("day"))
            .agg(F.when(mean >= TONE_CUT, "positive").when(mean <= -TONE_CUT, "negative")
                 .otherwise("neutral").alias("tone")))
    moves = with_later_closes(bars.select("ticker", "market", "date", "close"), horizons).select(
        "ticker", F.struct("market", "date", *[gain("close", f"close_{h}").alias(f"gain_{h}") for h in horizons]).alias("bar"))

    # News stands before the bar of its own day, so the last bar above it is
    # one of an earlier day.
    line = (moves.select("ticker", F.col("bar.date").alias("day"), "bar", F.lit(None).cast("string").alias("tone"))
            .unionByName(news.withColumn("bar", F.lit(None).cast(moves.schema["bar"].dataType))))
    above = Window.partitionBy("ticker").orderBy("day", F.col("tone").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    based = (line.withColumn("base", F.last("bar", ignorenulls=True).over(above))
             .where("tone IS NOT NULL AND base IS NOT NULL").select("tone", "base.*"))

    def by_horizon(rows: DataFrame, *columns: str) -> DataFrame:
        gains = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"gain_{h}").alias("gain")) for h in horizons])
        return (rows.select(*columns, F.explode(gains).alias("g")).select(*columns, "g.*").where("gain IS NOT NULL"))

    listed = moves.join(tickers.select("ticker"), "ticker", "left_semi").select("bar.*")
    market = by_horizon(listed, "market", "date").groupBy("market", "date", "horizon").agg(F.avg("gain").alias("market_gain"))
    return (by_horizon(based, "market", "date", "tone").join(market, ["market", "date", "horizon"], "left")
            .groupBy("market", "tone", "horizon")
            .agg(F.count("*").alias("n"), F.avg("gain").alias("mean_return"), F.avg("market_gain").alias("market_return")))

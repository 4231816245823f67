"""Votes, scores, labels and rankings on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import signals


def test_final_score_and_label_examples(spark):
    df = spark.createDataFrame([(0.2, 0.8), (-0.4, 0.9), (0.4, None)],
                               "technical_score double, sentiment_score double")
    out = df.select(signals.final_score_column()).select("final_score", signals.label_column()).collect()
    assert [round(r.final_score, 9) for r in out] == [0.28, -0.22, 0.4]
    assert [r.signal for r in out] == ["BUY", "HOLD", "BUY"]


def test_threshold_tolerance(spark):
    df = spark.createDataFrame([(0.25 - 1e-12,), (-0.25 + 1e-12,), (0.2499,)], "final_score double")
    assert [r.signal for r in df.select(signals.label_column()).collect()] == ["BUY", "SELL", "HOLD"]


def test_top_picks_ties_by_ticker(spark):
    d = dt.date(2024, 1, 2)
    df = spark.createDataFrame([(d, "B", 0.5, "BUY"), (d, "A", 0.5, "BUY"), (d, "C", 0.9, "BUY")],
                               "date date, ticker string, final_score double, signal string")
    out = [(r.rank, r.ticker) for r in signals.top_picks(df, 2).orderBy("rank").collect()]
    assert out == [(1, "C"), (2, "A")]


def test_vote_ranges_on_real_bars(spark):
    from tests.conftest import data_dir
    from tickerlake.plans.jobs import prices_normalise

    votes = signals.signal_votes(prices_normalise(spark, data_dir("sf0.001")))
    cols = ["momentum", "cross", "volume", "rsi", "band"]
    bad = votes.where(" or ".join(f"{c} not in (-1, 0, 1) or {c} is null" for c in cols))
    assert bad.count() == 0
    first = votes.groupBy("ticker").agg(F.min("date").alias("date")).join(votes, ["ticker", "date"])
    assert first.where("momentum != 0 or cross != 0 or volume != 0").count() == 0


def test_weights_must_not_sum_to_zero():
    with pytest.raises(ValueError):
        signals.technical_score_column({k: 0.0 for k in signals.VOTE_NAMES})

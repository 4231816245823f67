"""Indicator definitions on small hand-made histories, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake.operators import indicators, signals

SCHEMA = "ticker string, market string, date date, open double, high double, low double, close double, volume bigint"


def history(spark, closes, volumes=None, ticker="X"):
    start = dt.date(2024, 1, 1)
    vols = volumes or [100] * len(closes)
    rows = [(ticker, "US", start + dt.timedelta(days=i), c, c, c, c, v)
            for i, (c, v) in enumerate(zip(closes, vols))]
    return spark.createDataFrame(rows, SCHEMA)


def ordered(df):
    return sorted(df.collect(), key=lambda r: r.date)


def test_closes_one_to_thirty(spark):
    rows = ordered(indicators.indicators(history(spark, [float(i) for i in range(1, 31)])))
    assert all(r.ma5 is None for r in rows[:4]) and rows[4].ma5 == pytest.approx(3.0)
    assert all(r.rsi14 is None for r in rows[:14])
    assert all(r.rsi14 == pytest.approx(100.0) for r in rows[14:])
    assert rows[19].bb_upper == pytest.approx(22.032563, abs=1e-6)
    assert rows[19].bb_lower == pytest.approx(-1.032563, abs=1e-6)
    assert rows[18].bb_upper is None
    assert rows[24].macd is None and rows[25].macd is not None
    assert all(r.macd_signal is None for r in rows)  # shown from bar 34 only


def test_constant_close_and_zero_volume(spark):
    rows = ordered(indicators.indicators(history(spark, [7.25] * 60, [0] * 60)))
    last = rows[-1]
    assert last.rsi14 == 50.0
    assert last.macd == 0.0 and last.macd_signal == 0.0
    assert last.bb_upper == pytest.approx(7.25) and last.bb_lower == pytest.approx(7.25)
    assert last.volume_ratio is None


def test_grouped_pass_equals_window_expressions_without_a_window(spark):
    closes = [10 + (i * 37 % 101) / 7 for i in range(230)]
    volumes = [None if i in (40, 41) else 0 if 100 <= i < 125 else 1000 + i * i % 977 for i in range(230)]
    bars = history(spark, closes, volumes).unionByName(history(spark, closes[:3], volumes[:3], "SHORT"))
    found = indicators.indicator_bars(bars)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    expected = bars.select("ticker", "date", *indicators.moving_average_columns(), *indicators.bollinger_columns(),
                           indicators.volume_ratio_column(), indicators.turnover_column())
    key = lambda r: (r.ticker, r.date)
    assert sorted(found.select(*expected.columns).collect(), key=key) == sorted(expected.collect(), key=key)


def test_grouped_pass_moves_only_the_columns_to_keep(spark):
    bars = history(spark, [float(i % 9 + i) for i in range(60)])
    kept = ["ticker", "date", "high", "ma20", "_close_1"]
    found = indicators.indicator_bars(bars, kept)
    assert found.columns == kept
    assert ordered(found) == ordered(indicators.indicator_bars(bars).select(kept))
    votes = signals.signal_votes(bars)._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in votes.splitlines() if "FlatMapGroupsInArrow" in line)
    assert "ma50#" in grouped and "open#" not in grouped and "turnover20#" not in grouped


def test_laws_on_real_bars(spark):
    from tests.conftest import data_dir
    from tickerlake.plans.jobs import prices_normalise

    clean = prices_normalise(spark, data_dir("sf0.001"))
    full = indicators.indicators(clean)
    bad = full.where("rsi14 < 0 or rsi14 > 100 or bb_lower > ma20 + 1e-9 or ma20 > bb_upper + 1e-9")
    assert bad.count() == 0
    # Adding later bars never changes earlier rows; order and partitioning do not matter.
    cut = "2020-01-01"
    early = indicators.indicators(clean.where(f"date < '{cut}'").repartition(7))
    later = full.where(f"date < '{cut}'")
    diff = early.exceptAll(later).count() + later.exceptAll(early).count()
    assert diff == 0

"""Cleaning landed bar deliveries (rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tickerlake.operators import prices
from tickerlake.schemas import LANDED

D = dt.date
T = dt.datetime


def bars(spark, rows):
    return spark.createDataFrame(rows, LANDED["price_bars"])


def test_dates_markets_and_latest_delivery(spark):
    nan = float("nan")
    rows = [
        (1, "1001.T", "2024-01-04", 10.0, 11.0, 9.0, 10.5, 100.0, T(2024, 1, 5)),
        (2, "1001.T", "2024-01-04T00:00:00+09:00", 10.0, 11.0, 9.0, 10.7, 200.0, T(2024, 2, 1)),
        (3, "1001.t", "2024-01-04 00:00:00", 1.0, 1.0, 1.0, 1.0, nan, T(2024, 1, 5)),
        (4, "AAA", "2024-01-04T00:00:00-05:00", None, 2.0, 1.0, nan, 5.0, T(2024, 1, 5)),
        (5, "AAA", "", 1.0, 1.0, 1.0, 1.0, 1.0, T(2024, 1, 5)),
        (6, "AAA", "NaT", 1.0, 1.0, 1.0, 1.0, 1.0, T(2024, 1, 5)),
        (7, "AAA", "0000-00-00", 1.0, 1.0, 1.0, 1.0, 1.0, T(2024, 1, 5)),
        (8, "AAA", "2024-01-05", None, 2.0, 1.0, 1.5, None, T(2024, 1, 5)),
        (8, "AAA", "2024-01-05", None, 2.0, 1.0, 1.5, None, T(2024, 1, 5)),
    ]
    out = {(r.ticker, r.date): r for r in prices.normalise_prices(bars(spark, rows)).collect()}
    assert set(out) == {("1001.T", D(2024, 1, 4)), ("1001.t", D(2024, 1, 4)), ("AAA", D(2024, 1, 5))}
    jp = out[("1001.T", D(2024, 1, 4))]
    assert (jp.market, jp.close, jp.volume) == ("JP", 10.7, 200)
    lower = out[("1001.t", D(2024, 1, 4))]
    assert lower.market == "US" and lower.volume is None
    aaa = out[("AAA", D(2024, 1, 5))]
    assert aaa.open is None and aaa.volume is None and aaa.close == 1.5


def test_same_fetch_time_breaks_ties_by_load_then_close(spark):
    t = T(2024, 3, 1)
    rows = [(5, "X", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, t),
            (9, "X", "2024-01-02", 2.0, 2.0, 2.0, 2.0, 2.0, t),
            (9, "X", "2024-01-02 00:00:00", 3.0, 3.0, 3.0, 3.0, 3.0, t)]
    (row,) = prices.normalise_prices(bars(spark, rows)).collect()
    # Same load: the greater bar_time text wins ("2024-01-02 00:00:00").
    assert row.close == 3.0


def test_empty_summary_still_has_all_row(spark):
    empty = prices.normalise_prices(bars(spark, []))
    rows = prices.load_summary(empty).collect()
    assert [(r.market, r.rows, r.tickers, r.first_date) for r in rows] == [("ALL", 0, 0, None)]


def test_range_is_inclusive_and_empty_when_reversed(spark):
    rows = [(1, "X", f"2024-01-0{d}", 1.0, 1.0, 1.0, 1.0, 1.0, T(2024, 2, 1)) for d in (1, 2, 3)]
    clean = prices.normalise_prices(bars(spark, rows))
    assert prices.prices_in_range(clean, "2024-01-02", "2024-01-03").count() == 2
    assert prices.prices_in_range(clean, "2024-01-03", "2024-01-01").count() == 0


def test_panel_to_bars_skips_absent_and_keeps_nulls(spark):
    panel = spark.createDataFrame(
        [(T(2024, 1, 4), (1.0, 2.0, 0.5, 1.5, None), None),
         (T(2024, 1, 5), (1.0, None, 0.5, None, 3.0), (5.0, 6.0, 4.0, 5.5, 7.0))],
        "Date timestamp_ntz, `1001.T` struct<open:double,high:double,low:double,close:double,volume:double>,"
        " `1001.t` struct<open:double,high:double,low:double,close:double,volume:double>")
    out = sorted(prices.panel_to_bars(panel, ["1001.T", "1001.t", "MISSING"]).collect())
    assert [(r.ticker, r.market, r.date, r.high, r.volume) for r in out] == [
        ("1001.T", "JP", D(2024, 1, 4), 2.0, None), ("1001.t", "US", D(2024, 1, 5), 6.0, 7)]


def test_panel_columns_are_not_renamed_in_the_plan(spark):
    bar = "struct<open:double,high:double,low:double,close:double,volume:double>"
    panel = spark.createDataFrame([], f"Date timestamp_ntz, A {bar}, B {bar}")
    plan = prices.panel_to_bars(panel, ["A", "B"])._jdf.queryExecution().optimizedPlan().toString()
    assert "array(A#" in plan and " AS c1#" not in plan


def test_quality_report_counts(spark):
    t = T(2024, 2, 1)
    rows = [(1, "X", "2024-01-02", 1.0, 2.0, 1.0, 1.5, 10.0, t),
            (1, "X", "2024-01-02", 1.0, 2.0, 1.0, 1.5, 10.0, t),
            (2, "X", "2024-01-02", 1.0, 2.0, 1.0, 1.6, 10.0, T(2024, 2, 2)),
            (2, "X", "bad", 1.0, 1.0, 2.0, 1.0, None, t)]
    (r,) = prices.bar_quality_report(bars(spark, rows)).collect()
    assert (r.rows, r.duplicate_rows, r.bad_date, r.null_volume, r.bad_range) == (4, 1, 1, 1, 1)
    assert (r.keys, r.redelivered_keys, r.revised_keys) == (1, 1, 1)
    (rev,) = prices.bar_revisions(bars(spark, rows)).collect()
    assert (rev.loads, rev.versions, rev.first_close, rev.final_close) == (2, 2, 1.5, 1.6)


def deliveries(spark):
    """Made-up deliveries: a copy, two zeros, a volume that goes missing, a new close."""
    rows = [(1, "A", "2024-01-02", 1.0, 2.0), (1, "A", "2024-01-02", 1.0, 2.0), (2, "A", "2024-01-02", 1.0, 2.0),
            (1, "A", "2024-01-03", 0.0, 2.0), (1, "A", "2024-01-03", -0.0, 2.0),
            (1, "A", "2024-01-04", 1.0, 2.0), (3, "A", "2024-01-04", 1.0, None),
            (1, "A", "2024-01-05", 1.0, 2.0), (1, "A", "2024-01-05", 3.0, 2.0),
            (1, "A", "2024-01-06", 1.0, 2.0), (1, "A", "2024-01-06", None, 9.0)]
    return spark.createDataFrame(rows, "load_id long, ticker string, bar_time string, close double, volume double").selectExpr(
        "*", "1d open", "9d high", "0d low", "timestamp_seconds(load_id) fetched_at")


def test_quality_report_tells_revisions_without_distinct_counts(spark):
    report = prices.bar_quality_report(deliveries(spark))
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()
    row = report.first()
    assert (row["rows"], row.duplicate_rows, row["keys"], row.redelivered_keys, row.revised_keys) == (11, 2, 5, 2, 2)


def test_revisions_are_found_without_distinct_counts(spark):
    found = prices.bar_revisions(deliveries(spark))
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((str(r.date), r.loads, r.versions, r.first_close, r.final_close) for r in found.collect()) == [
        ("2024-01-04", 2, 2, 1.0, 1.0), ("2024-01-05", 1, 2, 1.0, 3.0)]


def test_columns_left_out_change_no_others(spark):
    """Rows of one load that differ in what is left out, in time or in NULLs give the same bar."""
    rows = [(load, "AAA", f"2024-01-04{time}", o, 9.0, 1.0, close, volume, T(2024, 1, 5))
            for load, time, o, close, volume in [
                (1, "", 1.0, 8.0, 5.0), (2, "", 3.0, 4.0, None), (2, "", 2.0, 4.0, 7.0), (2, "", None, 4.0, 7.0), (2, "", 9.0, 3.0, 8.0)]]
    rows += [(3, "BBB", f"2024-01-04{time}", 1.0, 9.0, 1.0, close, 1.0, T(2024, 1, 5)) for time, close in [(" 10:00", 2.0), (" 09:00", 5.0), ("", 6.0)]]
    whole = {r.ticker: r for r in prices.normalise_prices(bars(spark, rows)).collect()}
    assert (whole["AAA"].close, whole["AAA"].volume, whole["AAA"].open, whole["BBB"].close) == (4.0, 7, 2.0, 2.0)
    for wanted in (["close"], ["close", "volume"], ["open", "close"], ["volume"]):
        some = prices.normalise_prices(bars(spark, rows), wanted)
        assert some.columns == ["ticker", "market", "date", *[c for c in prices.PRICE_COLUMNS if c in wanted]]
        assert all(r[c] == whole[r.ticker][c] for r in some.collect() for c in some.columns)

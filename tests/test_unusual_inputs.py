"""Inputs at the edge of what may land: extreme prices, odd documents, restarts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerlake.operators import indicators, macro, news, signals, universe
from tickerlake.operators.tables import TableStore
from tickerlake.plans import jobs
from tickerlake.sources.feeds import poll_items

DAY = datetime.date(2024, 1, 1)


def bars(spark, closes, volume=1.0):
    rows = [("A", "US", DAY + datetime.timedelta(i), c, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, market string, date date, close double, volume double")


def test_small_and_large_statistics_are_not_rounded(spark):
    means = indicators.moving_averages(bars(spark, [3e-7] * 6)).orderBy("date").collect()
    assert means[5]["ma5"] == pytest.approx(3e-7, rel=1e-12)
    kept = indicators.liquidity_filter(bars(spark, [2e6] * 20, 1e7)).collect()
    assert [r["turnover20"] for r in kept] == [pytest.approx(2e13)]


def test_cross_falls_on_its_own_day(spark):
    closes = [1.0 - i * 1e-9 for i in range(205)] + [1.0 + i * 1e-7 for i in range(30)]
    mean = lambda i, n: sum(closes[i + 1 - n:i + 1]) / n
    expected = [i for i in range(200, len(closes))
                if mean(i, 50) - mean(i, 200) > 1e-9 and mean(i - 1, 50) - mean(i - 1, 200) <= 1e-9]
    found = signals.golden_cross(bars(spark, closes)).where("vote = 1").collect()
    assert [(r["date"] - DAY).days for r in found] == expected[:1]


def test_only_valid_json_gives_observations(spark):
    good = '{"observations":[{"date":"2024-01-02","value":"7.5"}]}'
    bodies = [good, good.replace('"', "'"), good + " more", good + "," + good, good[:-5], None, " " + good + "\n", "[]"]
    payloads = spark.createDataFrame([(i, "OILWTI_D", b) for i, b in enumerate(bodies)], "payload_id long, series_id string, body string")
    found = macro.series_observations(payloads.withColumn("fetched_at", F.current_timestamp())).collect()
    assert sorted(r["payload_id"] for r in found) == [0, 6]


def test_polls_that_declare_an_encoding(spark):
    item = "<rss><channel><item><title>Ölpreis</title></item></channel></rss>"
    for encoding in ("iso-8859-1", "utf-8", "no-such-encoding"):
        assert poll_items(f'<?xml version="1.0" encoding="{encoding}"?>{item}')[0][1] == "Ölpreis"
    assert poll_items("<rss>") is None and poll_items(None) is None


def test_publication_times(spark):
    texts = {"Tue, 02 Jan 24 03:04:05 GMT": "2024-01-02 03:04:05", "2 Jan 99 03:04 EST": "1999-01-02 08:04:00",
             "2024-01-02T03:04:05.25+01:00": "2024-01-02 02:04:05.25", "Tue, 02 Jan 2024 03:04:05 +0900": "2024-01-01 18:04:05",
             "2 Jan 024 03:04 GMT": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", news.parse_pub_date(F.col("t")).cast("string")).collect()
    assert dict(map(tuple, found)) == texts


def test_constituents_with_a_header_section(spark):
    html = ('<table id="constituents"><thead><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th></tr></thead>'
            "<tbody><tr><td>AB.C</td><td>Made Up</td><td>Energy</td></tr></tbody></table>")
    pages = spark.createDataFrame([(1, "https://x/en/list", html)], "page_id long, url string, html string")
    found = universe.sp500_constituents(pages.withColumn("fetched_at", F.current_timestamp())).collect()
    assert [(r["ticker"], r["name"], r["sector"]) for r in found] == [("AB-C", "Made Up", "Energy")]


def test_sheet_without_a_header_fails(spark):
    sheet = spark.createDataFrame([(1, 1, DAY, 1, ["2024", "1301"])],
                                  "row_id long, sheet_id long, as_of date, row_pos long, cells array<string>")
    with pytest.raises(Exception, match="lacks a required header"):
        universe.topix_constituents(sheet).collect()


def poll(poll_id: int, day: int) -> tuple:
    xml = (f"<rss><channel><item><title>Oil {poll_id}</title><guid>g{poll_id}</guid>"
           f"<pubDate>{day:02d} Jan 2024 00:00:00 GMT</pubDate></item></channel></rss>")
    return poll_id, "wire", "u", datetime.datetime(2024, 1, day), xml


def test_loads_merge_into_a_lasting_store(spark, tmp_path):
    spark.conf.set("spark.tickerlake.store", str(tmp_path))
    try:
        first = jobs.oil_prices_load(spark, data_dir("sf0.001")).count()
        assert jobs.oil_prices_load(spark, data_dir("sf0.001")).count() == first
        kept = TableStore(spark, str(next(tmp_path.iterdir())))
        assert kept.read("raw_oil_prices").count() == first > 0
    finally:
        spark.conf.unset("spark.tickerlake.store")

"""Feed parsing, keywords and sentiment.  Every headline, feed and poll below
is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import news
from tickerlake.schemas import LANDED

T, D = dt.datetime, dt.date

LEXICON = [("good", "word", 2.0), ("bad", "word", -2.5), ("very", "booster", 0.293),
           ("slightly", "booster", -0.293), ("not", "negation", None), ("isn't", "negation", None)]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, LANDED["lexicon"])


def titled(spark, titles):
    rows = [(str(i), T(2024, 1, 1), "wire", t) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "id string, published timestamp, source string, title string")


def test_keywords_whole_words(spark):
    df = titled(spark, ["Oil jumps as OPEC cuts oil", "Soil report", "Boiling toil", "OPEC+ meets", None])
    got = {r.title: r.keywords for r in news.news_keywords(df).collect()}
    assert got == {"Oil jumps as OPEC cuts oil": ["oil", "opec"], "OPEC+ meets": ["opec"]}


@pytest.mark.parametrize("title,expected", [
    ("oil good", 0.458831), ("oil not good", -0.356959), ("oil unchanged", 0.0),
    ("oil very good", (2.293) / (2.293 ** 2 + 15) ** 0.5),
    ("oil GOOD", (2.733) / (2.733 ** 2 + 15) ** 0.5),
    ("OIL GOOD", 0.458831),
    ("oil good!!", (2 + 0.584) / ((2 + 0.584) ** 2 + 15) ** 0.5),
    ("oil good but bad", (2 * 0.5 - 2.5 * 1.5) / ((2 * 0.5 - 2.5 * 1.5) ** 2 + 15) ** 0.5),
    ("oil isn't really very good.", -0.74 * 2.293 / ((0.74 * 2.293) ** 2 + 15) ** 0.5),
])
def test_sentiment_rules(spark, title, expected):
    kw = news.news_keywords(titled(spark, [title]))
    (row,) = news.headline_sentiment(kw, lexicon(spark)).collect()
    assert row.sentiment == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("text,expected", [
    ("Mon, 08 Apr 2024 21:55:50 +0000", T(2024, 4, 8, 21, 55, 50)),
    ("08 Apr 2024 21:55:50 GMT", T(2024, 4, 8, 21, 55, 50)),
    ("Fri, 09 Jan 2026 20:49:45 +0900", T(2026, 1, 9, 11, 49, 45)),
    ("Sat, 30 Aug 2025 22:30:32 EST", T(2025, 8, 31, 3, 30, 32)),
    ("Mon, 20 Apr 2026 12:09 PDT", T(2026, 4, 20, 19, 9, 0)),
    ("2025-03-16T09:52:02Z", T(2025, 3, 16, 9, 52, 2)),
    ("2025-03-16T09:52:02+09:00", T(2025, 3, 16, 0, 52, 2)),
    ("2025-13-45", None), ("soon", None), (None, None),
])
def test_pub_dates(spark, text, expected):
    (row,) = spark.createDataFrame([(text,)], "t string").select(news.parse_pub_date(F.col("t")).alias("p")).collect()
    assert row.p == expected


POLL_1 = """<?xml version="1.0" encoding="UTF-8"?><rss><channel>
<item><title><![CDATA[  Oil <b>gas</b> good ]]></title><guid>g1</guid><pubDate>Mon, 08 Apr 2024 21:55:50 GMT</pubDate></item>
<item><title>No key here</title></item>
<item><link>https://x/2</link><title>Iran &amp; oil talks</title></item>
</channel></rss>"""
POLL_2 = POLL_1.replace("Oil <b>gas</b> good", "Corrected oil title")
BROKEN = "<rss><channel><item><title>cut off"


def polls(spark):
    rows = [(1, "wire", "u", T(2024, 4, 9), POLL_1), (2, "wire", "u", T(2024, 4, 10), POLL_2),
            (3, "wire", "u", T(2024, 4, 11), BROKEN)]
    return spark.createDataFrame(rows, LANDED["feed_polls"])


def test_feed_items_earliest_copy_wins(spark):
    items = {r.title: r for r in news.feed_items(polls(spark)).collect()}
    assert set(items) == {"Oil <b>gas</b> good", "No key here", "Iran & oil talks"}
    first = items["Oil <b>gas</b> good"]
    assert first.first_polled_at == T(2024, 4, 9) and first.published == T(2024, 4, 8, 21, 55, 50)
    import hashlib
    assert first.id == hashlib.sha256("wire|g1".encode()).hexdigest()
    (q,) = news.feed_quality_report(polls(spark)).collect()
    assert (q.polls, q.bad_polls, q.copies, q.no_key, q.ids, q.corrected) == (3, 1, 6, 0, 3, 1)
    assert q.repeated_copies == 3 and q.null_published == 2


def test_sentiment_asof_friday_news(spark):
    daily = spark.createDataFrame([(D(2024, 1, 5), 1, 0.5)], "day date, items bigint, mean_sentiment double")
    bars = spark.createDataFrame([("X", D(2024, 1, d)) for d in (5, 8, 9)], "ticker string, date date")
    got = {r.date: r.sentiment_score for r in news.sentiment_asof(bars, daily).collect()}
    assert got == {D(2024, 1, 5): None, D(2024, 1, 8): 0.5, D(2024, 1, 9): None}


def test_ticker_mentions_follow_whole_words(spark):
    """Companies and titles are made up."""
    titles = ["UPDATE 2-ACME's  oil: great!", "Acmeco rises", "Acme Oil Works and Böhm&Co", None, "oil acme", "--"]
    items = spark.createDataFrame([(str(i), None, "w", t) for i, t in enumerate(titles)],
                                  "id string, published timestamp, source string, title string")
    names = spark.createDataFrame([("A", "Acme"), ("A", "ACME oil"), ("B", "acme oil-works"), ("C", "böhm & co"), ("D", "Böhm, Co."),
                                   ("E", "&"), ("Z", "acme")], "ticker string, name string")
    tickers = spark.createDataFrame([(t,) for t in "ABCDE"], "ticker string")
    lexicon = spark.createDataFrame([("great", "word", 3.0)], "token string, kind string, valence double")
    found = news.ticker_mentions(items, names, tickers, lexicon).collect()
    assert sorted((r["id"], r["ticker"]) for r in found) == [("0", "A"), ("2", "A"), ("2", "B"), ("2", "C"), ("2", "D"), ("4", "A")]
    assert {r["id"]: r["sentiment"] > 0 for r in found} == {"0": True, "2": False, "4": False}

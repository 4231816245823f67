"""Scores, screens and rankings of whole landed tables against plain Python.

The inputs of each step come from statements and jobs with tests of their own.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.compare import _same, duckdb_frame
from tests.conftest import data_dir
from tickerlake.operators import indicators, prices, signals
from tickerlake.plans import jobs

LANDED = "sf0.01"


def by_key(rows, *keys: str) -> dict:
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def sql_rows(sql: str) -> list[dict]:
    frame = duckdb_frame(sql, data_dir(LANDED)).astype(object)
    rows = frame.where(frame.notna(), None).to_dict("records")
    return [{k: v.date() if k == "date" and isinstance(v, dt.datetime) else v for k, v in r.items()} for r in rows]


def assert_rows(found: dict, expected: dict) -> None:
    assert expected and found.keys() == expected.keys()
    for key, row in expected.items():
        assert all(_same(found[key][c], v, 1e-7) for c, v in row.items()), (key, found[key], row)


@pytest.fixture(scope="module")
def universe(spark):
    return {r.ticker: r for r in jobs.universe_build(spark, data_dir(LANDED)).collect()}


@pytest.fixture(scope="module")
def scores(spark):
    """Score and label of every clean bar."""
    means = {r.day: r.mean_sentiment for r in jobs.daily_sentiment(spark, data_dir(LANDED)).collect()}
    found = {}
    for r in sql_rows(signals.TECHNICAL_SCORES_SQL):
        days = [r["date"] - dt.timedelta(days=k) for k in (1, 2, 3)]
        sentiment = next((means[d] for d in days if d in means), None)
        technical = r["technical_score"]
        final = technical + 0.5 * (sentiment or 0) * abs(technical)
        found[r["ticker"], r["date"]] = {
            "technical_score": technical, "sentiment_score": sentiment, "final_score": final,
            "signal": "BUY" if final >= 0.25 - 1e-9 else "SELL" if final <= -0.25 + 1e-9 else "HOLD"}
    return found


def test_final_scores_and_labels(spark, scores):
    columns = {"final_scores": ["technical_score", "sentiment_score", "final_score"], "score_labels": ["final_score", "signal"]}
    for job, names in columns.items():
        found = getattr(jobs, job)(spark, data_dir(LANDED))
        assert found.columns == ["ticker", "date", *names]
        assert_rows(by_key(found.collect(), "ticker", "date"), {k: {c: s[c] for c in names} for k, s in scores.items()})


def test_only_universe_tickers_are_cleaned(spark, universe, monkeypatch):
    """Bars of other tickers leave before cleaning."""
    landed = {r.ticker for r in jobs.prices_normalise(spark, data_dir(LANDED)).select("ticker").distinct().collect()}
    cleaned = []
    clean = prices.normalise_prices
    monkeypatch.setattr(prices, "normalise_prices", lambda bars, columns: cleaned.append(bars) or clean(bars, columns))
    found = [job(spark, data_dir(LANDED)) for job in (jobs.top_picks, jobs.signal_backtest)]
    assert len(cleaned) == len(found)
    assert landed - universe.keys()
    for bars in list(cleaned):
        assert {r.ticker for r in bars.select("ticker").distinct().collect()} == landed & universe.keys()


def test_sector_signal_breadth(spark, scores, universe):
    counts = defaultdict(Counter)
    for (t, day), s in scores.items():
        if t in universe:
            counts[universe[t].market, universe[t].sector, day][s["signal"].lower()] += 1
    expected = {k: {"stocks": n.total(), "buy": n["buy"], "sell": n["sell"], "hold": n["hold"], "buy_share": n["buy"] / n.total()}
                for k, n in counts.items()}
    assert_rows(by_key(jobs.sector_signal_breadth(spark, data_dir(LANDED)).collect(), "market", "sector", "date"), expected)


def test_listed_golden_crosses(spark, universe):
    expected = {(r["ticker"], r["date"]): {**{c: r[c] for c in ("vote", "ma50", "ma200")},
                                           **{c: universe[r["ticker"]][c] for c in ("market", "name", "sector", "index_name")}}
                for r in sql_rows(signals.GOLDEN_CROSS_SQL) if r["ticker"] in universe}
    assert_rows(by_key(jobs.listed_golden_crosses(spark, data_dir(LANDED)).collect(), "ticker", "date"), expected)


def test_keyword_daily_counts(spark):
    found = defaultdict(list)
    for r in jobs.headline_sentiment(spark, data_dir(LANDED)).collect():
        for keyword in r.keywords if r.published else []:
            found[r.published.date(), keyword].append(r.sentiment)
    expected = {k: {"items": len(v), "mean_sentiment": sum(v) / len(v)} for k, v in found.items()}
    assert_rows(by_key(jobs.keyword_daily_counts(spark, data_dir(LANDED)).collect(), "day", "keyword"), expected)

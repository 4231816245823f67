"""Jobs without an SQL statement, checked against plain-Python versions at sf0.01."""

from __future__ import annotations

import email.utils
import hashlib
import math
import re
import string
import xml.etree.ElementTree as ET

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tickerlake.operators.indicators import turnover_column
from tickerlake.plans import jobs


def _sentiment(title: str, lex: dict[str, tuple[str, float | None]]) -> float:
    toks = title.split()
    lk = [t.lower().strip(string.punctuation + "".join(ch for ch in t if not ch.isalnum() and ch not in "'")) for t in toks]
    has_lower = any(c.islower() for c in title)
    but = lk.index("but") if "but" in lk else -1
    s = 0.0
    for i, (tok, key) in enumerate(zip(toks, lk)):
        kind, v = lex.get(key, (None, None))
        if kind != "word":
            continue
        if tok.isupper() and has_lower:
            v += math.copysign(0.733, v) if v else 0.0
        if i >= 1 and lex.get(lk[i - 1], (None,))[0] == "booster":
            v += math.copysign(1, v) * lex[lk[i - 1]][1] if v else 0.0
        if any(lex.get(lk[j], (None,))[0] == "negation" for j in range(max(0, i - 3), i)):
            v *= -0.74
        if but >= 0:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        s += v
    if s != 0:
        s += math.copysign(0.292 * min(title.count("!"), 4), s)
    return s / math.sqrt(s * s + 15)


def test_headline_sentiment_matches_plain_python(spark):
    landed = data_dir("sf0.01")
    lex = {r.token: (r.kind, r.valence) for r in pd.read_parquet(f"{landed}/lexicon.parquet").itertuples()}
    got = jobs.headline_sentiment(spark, landed).toPandas()
    assert len(got) > 0
    for title, value in zip(got["title"], got["sentiment"]):
        assert value == pytest.approx(_sentiment(title, lex), abs=1e-9), title


def test_turnover_quantiles_within_rank_error(spark):
    landed = data_dir("sf0.01")
    t = jobs.prices_normalise(spark, landed).select("market", turnover_column()).toPandas().dropna()
    assert len(t) > 0
    q = jobs.turnover_quantiles(spark, landed).toPandas().set_index("market")
    for market, grp in t.groupby("market"):
        values = np.sort(grp["turnover20"].to_numpy())
        n = len(values)
        assert q.loc[market, "n"] == n
        for col, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            lo = values[max(0, math.floor((p - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((p + 0.01) * n))]
            assert lo <= q.loc[market, col] <= hi


_WS = re.compile(r"^\s+|\s+$")


def _feed_items(polls: pd.DataFrame) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for poll in polls.itertuples():
        try:
            root = ET.fromstring(poll.xml.encode("utf-8"))
        except ET.ParseError:
            continue
        for pos, item in enumerate(root.iter("item"), start=1):
            def text(tag):
                el = item.find(tag)
                v = _WS.sub("", "".join(el.itertext())) if el is not None else ""
                return v or None
            title, link, guid, pub = text("title"), text("link"), text("guid"), text("pubDate")
            key = guid or link or title
            if key is None:
                continue
            ident = hashlib.sha256(f"{poll.source}|{key}".encode()).hexdigest()
            rank = (pd.Timestamp(poll.polled_at), poll.poll_id, pos)
            if ident not in best or rank < best[ident][0]:
                best[ident] = (rank, title, pub)
    return best


def _utc(pub):
    if pub is None:
        return None
    try:
        if re.match(r"^\d{4}-", pub):
            return pd.Timestamp(pub).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(email.utils.parsedate_to_datetime(pub)).tz_convert("UTC").tz_localize(None)
    except (TypeError, ValueError):
        return None


def test_feed_items_match_plain_python(spark):
    landed = data_dir("sf0.01")
    want = _feed_items(pd.read_parquet(f"{landed}/feed_polls.parquet"))
    got = {r.id: r for r in jobs.feed_items(spark, landed).collect()}
    assert set(got) == set(want)
    for ident, (rank, title, pub) in want.items():
        assert got[ident].title == title
        expected = _utc(pub)
        actual = None if got[ident].published is None else pd.Timestamp(got[ident].published)
        assert actual == expected, (pub, actual, expected)


def test_liquidity_floor_history_within_rank_error(spark):
    landed = data_dir("sf0.01")
    t = jobs.prices_normalise(spark, landed).select("market", "date", turnover_column()).toPandas().dropna()
    t["year"] = pd.to_datetime(t["date"]).dt.year
    q = jobs.liquidity_floor_history(spark, landed).toPandas().set_index(["market", "year"])
    assert len(q) == t.groupby(["market", "year"]).ngroups
    for (market, year), grp in t.groupby(["market", "year"]):
        values = np.sort(grp["turnover20"].to_numpy())
        n = len(values)
        assert q.loc[(market, year), "n"] == n
        for col, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            lo = values[max(0, math.floor((p - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((p + 0.01) * n))]
            assert lo <= q.loc[(market, year), col] <= hi

"""Series payloads, oil prices, sector weights and sensitivity (made-up rows)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickerlake.operators import macro
from tickerlake.schemas import LANDED

D, T = dt.date, dt.datetime


def payloads(spark, rows):
    return spark.createDataFrame(rows, LANDED["series_payloads"])


def obs_body(pairs):
    return json.dumps({"observations": [dict(p) for p in pairs]})


def test_observation_values(spark):
    body = obs_body([[("date", "2024-01-02"), ("value", "70.5")], [("date", "2024-01-03"), ("value", ".")],
                     [("date", "2024-01-04"), ("value", "n/a")], [("date", "2024-01-05")],
                     [("date", "2024-01-08"), ("value", "-3.2")], [("date", "bad"), ("value", "1")],
                     [("date", "2024-01-09"), ("value", None)]])
    rows = [(1, "OILWTI_D", T(2024, 2, 1), body), (2, "OILBRENT_D", T(2024, 2, 1), '{"observations":[{"date":'),
            (3, "OILBRENT_D", T(2024, 2, 1), '{"error": "rate limited"}'),
            (4, "OILBRENT_D", T(2024, 2, 1), '{"observations": []}')]
    out = sorted(macro.series_observations(payloads(spark, rows)).collect(), key=lambda r: r.obs_pos)
    assert [(r.obs_pos, r.value) for r in out] == [(1, 70.5), (2, None), (3, None), (4, None), (5, -3.2), (7, None)]
    assert {r.column for r in out} == {"wti"}


def test_oil_full_outer_join_and_latest_non_null(spark):
    rows = [(1, "OILWTI_D", T(2024, 1, 1), obs_body([[("date", "2024-01-01"), ("value", "1")],
                                                      [("date", "2024-01-02"), ("value", "2")]])),
            (2, "OILWTI_D", T(2024, 2, 1), obs_body([[("date", "2024-01-02"), ("value", ".")]])),
            (3, "OILBRENT_D", T(2024, 1, 1), obs_body([[("date", "2024-01-02"), ("value", "5")],
                                                        [("date", "2024-01-03"), ("value", "6")]]))]
    out = [tuple(r) for r in macro.oil_prices(macro.series_observations(payloads(spark, rows))).collect()]
    assert out == [(D(2024, 1, 1), 1.0, None), (D(2024, 1, 2), 2.0, 5.0), (D(2024, 1, 3), None, 6.0)]
    empty = macro.oil_prices(macro.series_observations(payloads(spark, [])))
    assert empty.columns == ["date", "wti", "brent"] and empty.count() == 0


def test_sector_weights_labels_and_values(spark):
    cells = [["Banks", "nan", "x", "0", "-1", "7.5", "9"], ["", "3"], ["nan", "3"], ["None", "3"],
             ["12.5", "3"], ["1.2.3", "3"], ["-5", "2"], [" Retail Trade ", "n/a", "1.5"], ["Title only", "nan"]]
    rows = [(i, 1, D(2024, 1, 31), i, c) for i, c in enumerate(cells)]
    out = {r.sector: r.index_value for r in
           macro.sector_weights(spark.createDataFrame(rows, LANDED["weight_sheet"])).collect()}
    assert out == {"Banks": 7.5, "-5": 2.0, "Retail Trade": 1.5}


def test_headline_index_drops_bad_rows(spark):
    rows = [("IDX_JP225", "2024-01-04 00:00:00", None, None, None, 100.0, None),
            ("IDX_JP225", "2024-01-04 00:00:00", None, None, None, 100.0, None),
            ("IDX_JP225", "2024-01-05 00:00:00", None, None, None, float("nan"), None),
            ("IDX_JP225", "garbage", None, None, None, 5.0, None),
            ("OTHER", "2024-01-04", None, None, None, 1.0, None)]
    out = macro.headline_index(spark.createDataFrame(rows, LANDED["index_bars"])).collect()
    assert [(r.date, r.index_value, r.sector, r.source) for r in out] == [
        (D(2024, 1, 4), 100.0, "Nikkei225", "yfinance")]

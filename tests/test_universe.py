"""Constituent extraction from pages and sheets (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake.operators import universe
from tickerlake.schemas import LANDED
from tickerlake.sources.html_tables import page_table_rows

T = dt.datetime

JP_PAGE = """<html><body>
<table class="wikitable"><tr><td>0000</td><td>No heading</td></tr></table>
<h3><span>食品（10銘柄）</span>[編集]</h3>
<table class="wikitable sortable"><tbody>
<tr><th>コード</th><th>銘柄名</th></tr>
<tr><td> 1001 </td><td>Alpha<sup>1</sup></td></tr>
<tr><td>130A</td><td>Letters</td></tr><tr><td>123</td><td>Short</td></tr>
<tr><td>12345</td><td>Long</td></tr><tr><td>注記</td></tr>
</tbody></table>
<h4>銀行 (2銘柄) [注]</h4>
<table class="wikitable"><tr><td>1001</td><td>Alpha again<br>line</td></tr>
<tr><td>1002</td><td>Beta　</td></tr></table>
<table class="navbox"><tr><td>1003</td><td>Not listed</td></tr></table>
</body></html>"""

US_PAGE = """<html><body><table class="wikitable" id="changes"><tr><td>x</td><td>y</td></tr></table>
<table class="wikitable sortable" id="constituents">
<tr><th>Symbol</th><th>Security</th><th>GICS Sector</th></tr>
<tr><td> AB.C </td><td>Ab &amp; Co</td><td>Energy</td></tr>
<tr><td></td><td>No symbol</td><td>Energy</td></tr>
<tr><td>ZZ</td><td>nan</td><td> Utilities </td></tr>
<tr><td>AB.C</td><td>Later copy</td><td>Energy</td></tr>
<tr><td>ONLY</td></tr>
</table></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, LANDED["index_pages"])


def test_table_rows_parse_malformed_markup():
    rows = page_table_rows(7, "<table class='a b'><tr><td>x<br>y</td><td>&amp; z </td></tr></table><table>")
    assert rows[0][:7] == (7, 1, None, ["a", "b"], None, 1, ["xy", "& z"])


def test_nikkei_rows(spark):
    p = pages(spark, [(1, "https://w/ja/list", T(2025, 1, 5), JP_PAGE)])
    got = {r.ticker: r for r in universe.nikkei_constituents(p).collect()}
    assert set(got) == {"0000.T", "1001.T", "1002.T"}
    assert got["0000.T"].sector == ""
    assert (got["1001.T"].name, got["1001.T"].sector, got["1001.T"].market) == ("Alpha1", "食品", "JP")
    assert got["1002.T"].sector == "銀行"


def test_sp500_rows(spark):
    p = pages(spark, [(2, "https://w/en/list", T(2025, 1, 5), US_PAGE)])
    got = {r.ticker: r for r in universe.sp500_constituents(p).collect()}
    assert set(got) == {"AB-C", "ZZ"}
    assert got["AB-C"].name == "Ab & Co" and got["ZZ"].name == "" and got["ZZ"].sector == "Utilities"


HEADER = ["日付", "コード", "銘柄名", "33業種区分", "規模コード"]


def sheet(spark, body, header=HEADER, sheet_id=1):
    rows = [(sheet_id * 100, sheet_id, dt.date(2025, 1, 31), 0, header)]
    rows += [(sheet_id * 100 + i, sheet_id, dt.date(2025, 1, 31), i, c) for i, c in enumerate(body, 1)]
    return spark.createDataFrame(rows, LANDED["issue_sheet"])


def test_topix_tiers_and_sentinels(spark):
    body = [["d", "1001", "nan", "-", "1"], ["d", "1002", "-", "銀行業", "2"], ["d", "1003", "C", "x", "4.0"],
            ["d", "1004", "D", "x", "6"], ["d", "1005", "E", "x", "-"], ["d", "7203.0", "F", "x", "1"],
            ["d", "1006", "G", "x", None], ["d", "1001", "dup", "x", "1"]]
    got = {r.ticker: r for r in universe.topix_constituents(sheet(spark, body)).collect()}
    assert set(got) == {"1001.T", "1002.T", "1003.T"}
    assert (got["1001.T"].name, got["1001.T"].sector) == ("", "")
    assert got["1002.T"].name == "-"


def test_topix_missing_header_fails(spark):
    with pytest.raises(Exception, match="lacks a required header"):
        universe.topix_constituents(sheet(spark, [["d", "1001", "A", "x", "1"]],
                                          header=["日付", "コード", "銘柄名"])).collect()


def test_universe_prefers_nikkei_then_latest_run(spark):
    p = pages(spark, [(1, "https://w/ja/list", T(2025, 1, 5), JP_PAGE),
                      (2, "https://w/en/list", T(2025, 1, 5), US_PAGE)])
    s = sheet(spark, [["d", "1001", "Topix name", "建設業", "1"], ["d", "1009", "Nine", "化学", "2"]])
    cand = universe.universe_candidates(p, s)
    u = {r.ticker: r for r in universe.universe_build(cand).collect()}
    assert u["1001.T"].index_name == "Nikkei225" and u["1001.T"].name == "Alpha1"
    assert u["1009.T"].index_name == "TOPIX500"
    members = {(r.ticker, r.index_name) for r in universe.index_membership(cand).collect()}
    assert ("1001.T", "TOPIX500") in members and ("1001.T", "Nikkei225") in members
    (counts,) = universe.universe_counts(universe.universe_build(cand)).collect()
    assert (counts.total, counts.jp, counts.us) == (len(u), 4, 2)
    (empty,) = universe.universe_counts(universe.universe_build(cand.limit(0))).collect()
    assert (empty.total, empty.jp, empty.us) == (0, 0, 0)


def test_constituent_changes_between_months(spark):
    page_a = JP_PAGE
    page_b = JP_PAGE.replace("1002", "1007")
    p = pages(spark, [(1, "https://w/ja/a", T(2025, 1, 5), page_a), (3, "https://w/ja/b", T(2025, 2, 5), page_b)])
    s = sheet(spark, [["d", "1001", "A", "x", "1"]])
    cand = universe.universe_candidates(p, s)
    months = universe.index_snapshot_months(p, s)
    got = {(r.ticker, r.change) for r in universe.constituent_changes(cand, months).collect()}
    assert got == {("1002.T", "removed"), ("1007.T", "added")}


def test_rows_come_from_first_tbody_only():
    html = ("<table><thead><tr><th>H</th></tr></thead><tbody><tr><td>a</td></tr></tbody>"
            "<tbody><tr><td>b</td></tr></tbody></table><table><tr><td>c</td></tr></table>")
    assert [(r[1], r[5], r[6]) for r in page_table_rows(1, html)] == [(1, 1, ["a"]), (2, 1, ["c"])]

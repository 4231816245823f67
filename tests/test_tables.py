"""Keyed stored tables: upsert laws, keep-existing, append refusals, SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake.operators.tables import KeyConflictError, TableStore

D = dt.date
OIL = "date date, wti double, brent double"


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_whole_rows(spark, store):
    store.write("raw_oil_prices", spark.createDataFrame([(D(2024, 1, 1), 70.0, 75.0), (D(2024, 1, 2), 71.0, 76.0)], OIL))
    incoming = spark.createDataFrame([(D(2024, 1, 1), None, 80.0)], OIL)
    out = store.write("raw_oil_prices", incoming)
    assert rows(out) == [(D(2024, 1, 1), None, 80.0), (D(2024, 1, 2), 71.0, 76.0)]
    again = store.write("raw_oil_prices", incoming)
    assert rows(again) == rows(out)


def test_keep_existing_and_empty_incoming(spark, store):
    store.write("raw_oil_prices", spark.createDataFrame([(D(2024, 1, 1), 70.0, 75.0), (D(2024, 1, 2), 71.0, 76.0)], OIL))
    out = store.write("raw_oil_prices", spark.createDataFrame([(D(2024, 1, 1), None, 80.0)], OIL), "keep_existing")
    assert rows(out) == [(D(2024, 1, 1), 70.0, 80.0), (D(2024, 1, 2), 71.0, 76.0)]
    before = len(store.committed_snapshots("raw_oil_prices"))
    same = store.write("raw_oil_prices", spark.createDataFrame([], OIL))
    assert rows(same) == rows(out) and len(store.committed_snapshots("raw_oil_prices")) == before


def test_append_refuses_key_conflicts(spark, store):
    first = spark.createDataFrame([(D(2024, 1, 1), 1.0, 2.0)], OIL)
    store.write("raw_oil_prices", first, "append")
    with pytest.raises(KeyConflictError):
        store.write("raw_oil_prices", first, "append")
    dup = spark.createDataFrame([(D(2024, 1, 2), 1.0, 2.0), (D(2024, 1, 2), 3.0, 4.0)], OIL)
    with pytest.raises(KeyConflictError):
        store.write("raw_oil_prices", dup, "append")
    with pytest.raises(KeyConflictError):
        store.write("raw_oil_prices", spark.createDataFrame([(None, 1.0, 2.0)], OIL), "append")
    assert rows(store.read("raw_oil_prices")) == [(D(2024, 1, 1), 1.0, 2.0)]


def test_unordered_duplicates_rejected_and_ordering_resolves(spark, store):
    dup = spark.createDataFrame([(D(2024, 1, 2), 1.0, 2.0, 1), (D(2024, 1, 2), 3.0, 4.0, 2)], OIL + ", seq int")
    with pytest.raises(KeyConflictError):
        store.write("raw_oil_prices", dup.drop("seq"))
    out = store.write("raw_oil_prices", dup, order_by=["seq"])
    assert rows(out) == [(D(2024, 1, 2), 3.0, 4.0)]


def test_unknown_mode_and_retried_snapshot(spark, store):
    df = spark.createDataFrame([(D(2024, 1, 1), 1.0, 2.0)], OIL)
    with pytest.raises(ValueError):
        store.write("raw_oil_prices", df, "merge")
    store.write("raw_oil_prices", df, write_id="s.7")
    other = spark.createDataFrame([(D(2024, 1, 1), 9.0, 9.0)], OIL)
    assert rows(store.write("raw_oil_prices", other, write_id="s.7")) == [(D(2024, 1, 1), 1.0, 2.0)]


def test_sql_over_views(spark, store):
    store.write("raw_oil_prices", spark.createDataFrame([(D(2024, 1, 1), 1.0, 2.0)], OIL))
    (r,) = store.sql("SELECT count(*) AS n, max(wti) AS w FROM raw_oil_prices").collect()
    assert (r.n, r.w) == (1, 1.0)
    assert store.read("universe").count() == 0


def test_foundation_rerun_leaves_tables_unchanged(spark, tmp_path):
    from tests.conftest import data_dir
    from tickerlake.plans.foundation import Landed, foundation_refresh

    landed = Landed(spark, data_dir("sf0.001"))
    store = TableStore(spark, str(tmp_path / "foundation"))
    first = {r.load: (r.rows, r.tickers) for r in foundation_refresh(landed, store).collect()}
    assert set(first) == {"stock_universe", "oil_prices", "stock_prices", "nikkei_index", "tse_sector_indices"}
    tables = ["universe", "raw_prices", "raw_oil_prices", "sector_indices"]
    before = {t: store.read(t).collect() for t in tables}
    second = {r.load: (r.rows, r.tickers) for r in foundation_refresh(Landed(spark, data_dir("sf0.001")), store).collect()}
    assert second == first
    for t in tables:
        after = store.read(t)
        assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before[t]))
    keyed = store.read("raw_prices")
    assert keyed.select("ticker", "date").distinct().count() == keyed.count()


@pytest.mark.parametrize("mode", ["insert_or_replace", "keep_existing"])
def test_modes_match_dict_merge(spark, tmp_path, mode):
    import random

    rnd = random.Random(7)
    days = [D(2024, 1, d) for d in range(1, 13)]

    def batch(n):
        picked = rnd.sample(days, n)
        return [(d, rnd.choice([None, float(rnd.randint(1, 99))]), rnd.choice([None, float(rnd.randint(1, 99))]))
                for d in picked]

    expected: dict = {}
    store = TableStore(spark, str(tmp_path / mode))
    for n in (6, 5, 7):
        rows_in = batch(n)
        store.write("raw_oil_prices", spark.createDataFrame(rows_in, OIL), mode)
        for d, w, b in rows_in:
            if d not in expected or mode == "insert_or_replace":
                expected[d] = (w, b)
            elif mode == "keep_existing":
                old = expected[d]
                expected[d] = (w if w is not None else old[0], b if b is not None else old[1])
    got = {r.date: (r.wti, r.brent) for r in store.read("raw_oil_prices").collect()}
    assert got == expected


def bar(ticker, day, close):
    return ticker, "JP" if ticker.endswith(".T") else "US", day, None, None, None, close, None


def test_one_day_load_leaves_other_parts_alone(spark, store):
    from tickerlake.schemas import STORED

    bars = lambda *rows: spark.createDataFrame([bar(*r) for r in rows], STORED["raw_prices"][0])
    store.write("raw_prices", bars(*[(t, D(y, 5, d), float(d)) for t in ("1.T", "A") for y in (2022, 2023, 2024) for d in (1, 2)]))
    files = lambda: {f.split("part=")[1].split("/")[0]: f for f in sorted(store.read("raw_prices").inputFiles())}
    before, old = files(), store.read("raw_prices")
    assert set(before) == {f"{m}-{y}" for m in ("JP", "US") for y in (2022, 2023, 2024)}
    store.write("raw_prices", bars(("1.T", D(2024, 5, 3), 3.0), ("1.T", D(2025, 1, 6), 4.0), ("A", D(2023, 5, 1), 1.0)))
    after = files()
    # The bar of A is known already, so its part stays as well.
    assert {p for p in after if after[p] != before.get(p)} == {"JP-2024", "JP-2025"}
    assert store.read("raw_prices").count() == 14 and old.count() == 12
    snaps = store.committed_snapshots("raw_prices")
    store.write("raw_prices", store.read("raw_prices"))
    assert store.committed_snapshots("raw_prices") == snaps


def test_earliest_copy_wins_in_any_order_of_loads(spark, store):
    """The headlines are made up."""
    def news(title, hour, pos=0, key="x"):
        return spark.createDataFrame(
            [(key, None, "wire", title, 0.5, ["oil"], dt.datetime(2024, 1, 1, hour), 7, pos)],
            "id string, published timestamp, source string, title string, sentiment double, keywords array<string>, "
            "polled_at timestamp, poll_id bigint, item_pos int")

    titles = []
    for rows in (news("second", 5, 1), news("third", 6), news("first", 5, 0), news("second", 5, 1), news("other", 9, key="y")):
        titles.append({r["id"]: r["title"] for r in store.write("news_events", rows, "insert_earlier").collect()})
    assert titles == [{"x": "second"}] * 2 + [{"x": "first"}] * 2 + [{"x": "first", "y": "other"}]
    assert "polled_at" not in store.read("news_events").columns

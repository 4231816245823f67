"""The data foundation: five loads that fill the stored tables.

Order matters only once: the universe is loaded before prices, because the
price load keeps universe tickers only.  Each load reads its landed inputs
with explicit schemas, writes its rows once below the table (so the row count
and the upsert do not repeat the parse), and upserts them by key.
A failing source is logged and reported with zero rows; the other loads
still run.  Rerunning on the same inputs leaves every table's content
unchanged, and a stopped run can simply be run again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.joins import sized_broadcast
from tickerlake.operators import macro, news, prices, universe
from tickerlake.operators.tables import TableStore
from tickerlake.session import materialize
from tickerlake.sources.index_csv import read_index_histories_csv
from tickerlake.sources.landed import read_landed

log = logging.getLogger("tickerlake.foundation")

LOAD_NAMES = ["stock_universe", "oil_prices", "stock_prices", "nikkei_index", "tse_sector_indices"]


class Landed:
    """Landed inputs of one landing folder, read on demand with their schemas."""

    def __init__(self, spark: SparkSession, landed_dir: str):
        self.spark = spark
        self.dir = landed_dir
        self._universe: DataFrame | None = None

    def __call__(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.dir, name)

    # Frequently shared derivations.
    def clean_prices(self, *columns: str) -> DataFrame:
        """Clean bars with the price ``columns`` in use; all by default."""
        return prices.normalise_prices(self("price_bars"), columns or prices.PRICE_COLUMNS)

    def universe_prices(self, *columns: str) -> DataFrame:
        """Clean bars of universe tickers only.

        Cleaning and windows go by ticker, so the other tickers can leave
        before their bars are sorted and shuffled.
        """
        return prices.normalise_prices(restrict_to_universe(self("price_bars"), self.universe()),
                                       columns or prices.PRICE_COLUMNS)

    def universe_candidates(self) -> DataFrame:
        return universe.universe_candidates(self("index_pages"), self("issue_sheet"))

    def universe(self) -> DataFrame:
        """The built universe, computed once per job and kept in the
        checkpoint folder (it feeds several joins and size checks)."""
        if self._universe is None:
            self._universe = materialize(universe.universe_build(self.universe_candidates()))
        return self._universe

    def oil(self) -> DataFrame:
        return macro.oil_prices(macro.series_observations(self("series_payloads")))

    def index_levels(self) -> DataFrame:
        """Price levels for the sensitivity study: the headline index and the
        catalogued sector histories (never the sector weights)."""
        bars = self("index_bars")
        return macro.headline_index(bars).unionByName(
            macro.catalog_index_history(bars, self("index_catalog")))


def universe_for_join(u: DataFrame) -> DataFrame:
    """The universe as the small side of a join (broadcast when checked small)."""
    return sized_broadcast(u)


def restrict_to_universe(df: DataFrame, u: DataFrame) -> DataFrame:
    """Rows whose ticker is a universe ticker (exact, case-sensitive)."""
    return df.join(universe_for_join(u.select("ticker")), "ticker", "left_semi")


def _loaded(store: TableStore, name: str, rows: DataFrame, mode: str = "insert_or_replace") -> DataFrame:
    """Write rows to a table and return those rows."""
    staged = store.stage(name, rows)
    store.write(name, staged, mode)
    return staged.rows


def stock_universe_load(landed: Landed, store: TableStore) -> DataFrame:
    rows = landed.universe()
    counts = universe.universe_counts(rows).first()
    log.info("universe: total=%s jp=%s us=%s", counts["total"], counts["jp"], counts["us"])
    store.write("universe", rows)
    return rows


def stock_prices_load(landed: Landed, store: TableStore, universe_rows: DataFrame | None = None) -> DataFrame:
    u = universe_rows if universe_rows is not None else store.read("universe")
    staged = store.stage("raw_prices", restrict_to_universe(landed.clean_prices(), u))
    summary = staged.rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers")).first()
    log.info("stock prices: rows=%s tickers=%s", summary["rows"], summary["tickers"])
    store.write("raw_prices", staged)
    return staged.rows


def oil_prices_load(landed: Landed, store: TableStore) -> DataFrame:
    return _loaded(store, "raw_oil_prices", landed.oil(), "keep_existing")


def nikkei_index_load(landed: Landed, store: TableStore) -> DataFrame:
    return _loaded(store, "sector_indices", macro.headline_index(landed("index_bars")))


def tse_sector_indices_load(landed: Landed, store: TableStore) -> DataFrame:
    return _loaded(store, "sector_indices", macro.sector_weights(landed("weight_sheet")))


def sector_history_load(landed: Landed, store: TableStore) -> DataFrame:
    return _loaded(store, "sector_indices", macro.catalog_index_history(landed("index_bars"), landed("index_catalog")))


def news_events_load(landed: Landed, store: TableStore) -> DataFrame:
    """Merge scored news into ``news_events``, where each id keeps its earliest copy.

    Polls may land in any order: a copy older than the stored one replaces it.
    """
    items = news.news_keywords(news.placed_items(landed("feed_polls")))
    return store.write("news_events", news.headline_sentiment(items, landed("lexicon")), "insert_earlier")


def index_csv_load(landed: Landed, store: TableStore, paths: dict[str, str]) -> DataFrame:
    """Upsert downloaded CSV histories, one file per series, tagged from the catalog."""
    tags = {r.series: (r.market, r.sector, r.source) for r in landed("index_catalog").collect()}
    tags[macro.HEADLINE_SERIES] = ("JP", "Nikkei225", "Stooq")
    return _loaded(store, "sector_indices", read_index_histories_csv(landed.spark, paths, tags))


def foundation_refresh(landed: Landed, store: TableStore) -> DataFrame:
    """Run the five loads (universe before prices); one summary row each."""
    results: list[tuple[str, int, int | None]] = []

    def run(name, fn, with_tickers):
        try:
            rows = fn()
            n = rows.count()
            t = rows.select(F.count_distinct("ticker")).first()[0] if with_tickers else None
            results.append((name, n, t))
            return rows
        except Exception:
            log.exception("load %s failed; continuing with the others", name)
            results.append((name, 0, 0 if with_tickers else None))
            return None

    u = run("stock_universe", lambda: stock_universe_load(landed, store), True)
    run("oil_prices", lambda: oil_prices_load(landed, store), False)
    run("stock_prices", lambda: stock_prices_load(landed, store, u if u is not None else store.read("universe")), True)
    run("nikkei_index", lambda: nikkei_index_load(landed, store), False)
    run("tse_sector_indices", lambda: tse_sector_indices_load(landed, store), False)
    return landed.spark.createDataFrame(results, "load string, rows bigint, tickers bigint")

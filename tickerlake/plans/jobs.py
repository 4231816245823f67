"""One entry point per published query.

Every function takes a Spark session and a landing folder (the folder that
holds ``price_bars.parquet``, ``index_pages.parquet`` and the other landed
inputs), reads what it needs with explicit schemas, and returns the query's
DataFrame.  Jobs that write stored tables write them below the shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import indicators as ind
from tickerlake.operators import backtest, macro, news, prices, sensitivity, signals, universe
from tickerlake.operators.tables import TableStore
from tickerlake.plans import foundation, screener, update
from tickerlake.session import materialize, scratch_path
from tickerlake.sources.html_tables import html_table_rows as parse_table_rows

# --- helpers ---------------------------------------------------------------


def _landed(spark: SparkSession, landed_dir: str) -> foundation.Landed:
    return foundation.Landed(spark, landed_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    """The stored tables that a job writes to.

    ``spark.tickerlake.store`` names a lasting shared folder, where each run
    merges with those before it; without it every run has its own tables.
    """
    lasting = spark.conf.get("spark.tickerlake.store", None)
    return TableStore(spark, f"{lasting.rstrip('/')}/{name}" if lasting else scratch_path(spark, name))


def _scored_news(landed: foundation.Landed) -> DataFrame:
    items = news.feed_items(landed("feed_polls"))
    return news.headline_sentiment(news.news_keywords(items), landed("lexicon"))


def _daily(landed: foundation.Landed) -> DataFrame:
    return news.daily_sentiment(_scored_news(landed))


def _sensitivity(landed: foundation.Landed, series: str = "wti", min_obs: int = 12) -> DataFrame:
    rets = sensitivity.aligned_returns(landed.index_levels(), landed.oil(), series)
    return sensitivity.sector_sensitivity(sensitivity.event_returns(rets, landed("shock_events")), min_obs)


def _sensitive(landed: foundation.Landed, u: DataFrame | None = None) -> DataFrame:
    u = u if u is not None else landed.universe()
    return sensitivity.sensitive_stocks(u, _sensitivity(landed), landed("sector_map"))


# --- prices ----------------------------------------------------------------


def prices_normalise(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _landed(spark, landed_dir).clean_prices()


def prices_in_range(spark: SparkSession, landed_dir: str, start: str = "1990-01-01",
                    end: str | None = None) -> DataFrame:
    """Clean bars from ``start`` to ``end``; ``end`` defaults to the run date
    (the date the query starts, fixed once per query by Spark)."""
    run_date = F.current_date() if end is None else end
    return prices.prices_in_range(_landed(spark, landed_dir).clean_prices(), start, run_date)


def bar_quality_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    return prices.bar_quality_report(_landed(spark, landed_dir)("price_bars"))


def bar_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    return prices.bar_revisions(_landed(spark, landed_dir)("price_bars"))


def ticker_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    return prices.ticker_coverage(_landed(spark, landed_dir).clean_prices())


def load_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    return prices.load_summary(_landed(spark, landed_dir).clean_prices())


# --- indicators ------------------------------------------------------------


def moving_averages(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.moving_averages(_landed(spark, landed_dir).clean_prices("close"))


def rsi14(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.rsi14(_landed(spark, landed_dir).clean_prices("close"))


def macd(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.macd(_landed(spark, landed_dir).clean_prices("close"))


def bollinger_bands(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.bollinger_bands(_landed(spark, landed_dir).clean_prices("close"))


def volume_ratio(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.volume_ratio(_landed(spark, landed_dir).clean_prices("close", "volume"))


def liquidity_filter(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.liquidity_filter(_landed(spark, landed_dir).clean_prices("close", "volume"))


def turnover_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.turnover_quantiles(_landed(spark, landed_dir).clean_prices("close", "volume"))


def liquidity_floor_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    return ind.liquidity_floor_history(_landed(spark, landed_dir).clean_prices("close", "volume"))


def indicators_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Compute the indicators table once and store it keyed by (ticker, date)."""
    store = _store(spark, "indicators")
    rows = ind.indicators(_landed(spark, landed_dir).clean_prices("close", "volume"))
    return store.write("indicators", rows, "insert_or_replace")


# --- votes and scores --------------------------------------------------------


def signal_votes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.signal_votes(_landed(spark, landed_dir).clean_prices("close", "volume"))


def momentum_votes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.momentum_votes(_landed(spark, landed_dir).clean_prices("close"))


def golden_cross(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.golden_cross(_landed(spark, landed_dir).clean_prices("close"))


def volume_spikes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.volume_spikes(_landed(spark, landed_dir).clean_prices("close", "volume"))


def rsi_votes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.rsi_votes(_landed(spark, landed_dir).clean_prices("close"))


def band_votes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.band_votes(_landed(spark, landed_dir).clean_prices("close"))


def technical_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    return signals.technical_scores(_landed(spark, landed_dir).clean_prices("close", "volume"))


def final_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    return screener.final_scores(landed.clean_prices("close", "volume"), _daily(landed))


def score_labels(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    return screener.score_labels(landed.clean_prices("close", "volume"), _daily(landed))


def screener_run(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Score every universe bar and store the scores table."""
    landed = _landed(spark, landed_dir)
    scores = screener.screener_run(landed.universe_prices("close", "volume"), landed.universe(), _daily(landed))
    return _store(spark, "scores").write("scores", scores, "insert_or_replace")


def _screener_scores(landed: foundation.Landed, u: DataFrame) -> DataFrame:
    return screener.screener_run(landed.universe_prices("close", "volume"), u, _daily(landed))


def top_picks(spark: SparkSession, landed_dir: str, k: int = 10) -> DataFrame:
    landed = _landed(spark, landed_dir)
    return signals.top_picks(_screener_scores(landed, landed.universe()), k)


# What screens need of a bar beside its scores.
SCREENED = ("ticker", "date", "market", "turnover20")


def signal_screen(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    u = landed.universe()
    scored = screener.universe_scored_bars(landed.universe_prices("close", "volume"), u, _daily(landed), SCREENED)
    return screener.screen_scored(scored, _sensitive(landed, u))


def oil_sensitive_buy_list(spark: SparkSession, landed_dir: str, as_of: str | None = None) -> DataFrame:
    landed = _landed(spark, landed_dir)
    u = landed.universe()
    scored = materialize(screener.universe_scored_bars(landed.universe_prices("close", "volume"), u, _daily(landed), SCREENED))
    sens = _sensitive(landed, u)
    screened = screener.screen_scored(scored, sens)
    return screener.oil_sensitive_buy_list(screened, u, sens, as_of=as_of, scores=scored)


def picks_export(spark: SparkSession, landed_dir: str, k: int = 10, path: str | None = None) -> DataFrame:
    landed = _landed(spark, landed_dir)
    u = landed.universe()
    picks = screener.picks_with_names(signals.top_picks(_screener_scores(landed, u), k), u)
    return screener.export_picks(picks, path or scratch_path(spark, "picks-csv"))


def sector_signal_breadth(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    u = landed.universe()
    return screener.sector_signal_breadth(_screener_scores(landed, u), u)


def listed_golden_crosses(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    return screener.listed_golden_crosses(landed.clean_prices("close"), landed.universe())


# --- backtests ---------------------------------------------------------------


def _followed_scores(landed: foundation.Landed, steps: list[int]) -> DataFrame:
    """Scored universe bars with the closes that followed them."""
    bars = backtest.with_later_closes(landed.universe_prices("close", "volume"), steps)
    kept = ["ticker", "date", "market", *[f"close_{n}" for n in steps]]
    return screener.universe_scored_bars(bars, landed.universe(), _daily(landed), kept)


def signal_backtest(spark: SparkSession, landed_dir: str) -> DataFrame:
    """What stocks earned after BUY, SELL and HOLD, beside their market."""
    return backtest.signal_backtest(
        _followed_scores(_landed(spark, landed_dir), [1, *[1 + h for h in backtest.HORIZONS]]))


def picks_backtest(spark: SparkSession, landed_dir: str, k: int = 10) -> DataFrame:
    """What following the daily top picks would have earned."""
    scored = _followed_scores(_landed(spark, landed_dir), [1, 2])
    return backtest.picks_backtest(
        materialize(scored.select("date", "ticker", "final_score", "signal", "close_1", "close_2")), k)


def vote_weights(spark: SparkSession, landed_dir: str, split: str = "2025-01-01", horizon: int = 20) -> DataFrame:
    """Weights of the five votes fitted to later returns, tested on newer data."""
    landed = _landed(spark, landed_dir)
    bars = backtest.with_later_closes(landed.universe_prices("close", "volume"), [1, 1 + horizon]).withColumn(
        "exit_date", F.lead("date", 1 + horizon).over(ind.by_ticker()))
    voted = foundation.restrict_to_universe(signals.voted_bars(
        bars, ["ticker", "market", "date", "close_1", f"close_{1 + horizon}", "exit_date"]), landed.universe())
    return backtest.vote_weights(voted.select(
        "market", "date", "momentum", "cross", F.col("volume_vote").alias("volume"), F.col("rsi_vote").alias("rsi"),
        "band", F.col("close_1").alias("entry"), F.col(f"close_{1 + horizon}").alias("exit"), "exit_date"), split)


def news_reaction(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How stocks moved after good and bad headlines about them."""
    landed = _landed(spark, landed_dir)
    return backtest.news_reaction(_mentions(landed), landed.clean_prices(), landed.universe())


# --- universe ----------------------------------------------------------------


def html_table_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    return parse_table_rows(_landed(spark, landed_dir)("index_pages"))


def nikkei_constituents(spark: SparkSession, landed_dir: str) -> DataFrame:
    return universe.nikkei_constituents(_landed(spark, landed_dir)("index_pages")).select(
        *universe.CONSTITUENT_COLUMNS)


def topix_constituents(spark: SparkSession, landed_dir: str) -> DataFrame:
    return universe.topix_constituents(_landed(spark, landed_dir)("issue_sheet")).drop("row_pos")


def sp500_constituents(spark: SparkSession, landed_dir: str) -> DataFrame:
    return universe.sp500_constituents(_landed(spark, landed_dir)("index_pages")).select(
        *universe.CONSTITUENT_COLUMNS)


def universe_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _landed(spark, landed_dir).universe()


def index_membership(spark: SparkSession, landed_dir: str) -> DataFrame:
    return universe.index_membership(_landed(spark, landed_dir).universe_candidates())


def constituent_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    months = universe.index_snapshot_months(landed("index_pages"), landed("issue_sheet"))
    return universe.constituent_changes(landed.universe_candidates(), months)


def universe_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    return universe.universe_counts(_landed(spark, landed_dir).universe())


# --- loads -----------------------------------------------------------------


def stock_universe_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    return foundation.stock_universe_load(_landed(spark, landed_dir), _store(spark, "foundation"))


def stock_prices_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    store = _store(spark, "foundation")
    u = foundation.stock_universe_load(landed, store)
    return foundation.stock_prices_load(landed, store, u)


def oil_prices_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    return foundation.oil_prices_load(_landed(spark, landed_dir), _store(spark, "foundation")).orderBy("date")


def nikkei_index_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    return foundation.nikkei_index_load(_landed(spark, landed_dir), _store(spark, "foundation"))


def tse_sector_indices_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    return foundation.tse_sector_indices_load(_landed(spark, landed_dir), _store(spark, "foundation"))


def sector_history_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    return foundation.sector_history_load(_landed(spark, landed_dir), _store(spark, "foundation"))


def store_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Bring all stored tables up to date and report what changed."""
    return update.update_store(_landed(spark, landed_dir), _store(spark, "all"))


def foundation_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    return foundation.foundation_refresh(_landed(spark, landed_dir), _store(spark, "foundation"))


def series_observations(spark: SparkSession, landed_dir: str) -> DataFrame:
    return macro.series_observations(_landed(spark, landed_dir)("series_payloads"))


DEFAULT_TABLE_SQL = """
SELECT u.market, u.sector, count(DISTINCT p.ticker) AS tickers, count(*) AS bars,
       max(p.date) AS last_date, avg(p.close) AS mean_close
FROM raw_prices p JOIN universe u ON p.ticker = u.ticker
GROUP BY u.market, u.sector
"""


def table_sql(spark: SparkSession, landed_dir: str, query: str = DEFAULT_TABLE_SQL) -> DataFrame:
    """Load the foundation into a fresh store and run ``query`` over its views."""
    landed = _landed(spark, landed_dir)
    store = _store(spark, "foundation")
    foundation.foundation_refresh(landed, store)
    return store.sql(query)


# --- sensitivity -------------------------------------------------------------


def aligned_returns(spark: SparkSession, landed_dir: str, series: str = "wti") -> DataFrame:
    landed = _landed(spark, landed_dir)
    return sensitivity.aligned_returns(landed.index_levels(), landed.oil(), series)


def event_returns(spark: SparkSession, landed_dir: str) -> DataFrame:
    landed = _landed(spark, landed_dir)
    rets = sensitivity.aligned_returns(landed.index_levels(), landed.oil())
    return sensitivity.event_returns(rets, landed("shock_events"))


def sector_sensitivity(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sensitivity(_landed(spark, landed_dir))


def sensitivity_map_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load levels and oil first, then store the sensitivity map by key."""
    landed = _landed(spark, landed_dir)
    store = _store(spark, "foundation")
    foundation.nikkei_index_load(landed, store)
    foundation.sector_history_load(landed, store)
    foundation.oil_prices_load(landed, store)
    levels = store.read("sector_indices")
    rets = sensitivity.aligned_returns(levels, store.read("raw_oil_prices"))
    sens = sensitivity.sector_sensitivity(sensitivity.event_returns(rets, landed("shock_events")))
    return store.write("sector_sensitivity", sens.select(*sensitivity.SENSITIVITY_COLUMNS), "insert_or_replace")


def oil_shock_moves(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Which sectors rose and fell over each oil shock, and how deep they sank."""
    landed = _landed(spark, landed_dir)
    return sensitivity.shock_moves(landed.index_levels(), landed.oil(), landed("shock_events"))


def sector_rolling_beta(spark: SparkSession, landed_dir: str, n: int = 250) -> DataFrame:
    """Rolling n-day correlation and beta of each sector index on oil."""
    landed = _landed(spark, landed_dir)
    rets = sensitivity.aligned_returns(landed.index_levels(), landed.oil())
    return sensitivity.rolling_beta(rets, n)


def ticker_oil_beta(spark: SparkSession, landed_dir: str, series: str = "wti") -> DataFrame:
    """Each stock's own oil sensitivity (correlation, beta) per shock event."""
    landed = _landed(spark, landed_dir)
    return sensitivity.ticker_oil_beta(landed.clean_prices(), landed.oil(), landed("shock_events"), series)


def sensitive_stocks(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sensitive(_landed(spark, landed_dir))


# --- news ------------------------------------------------------------------


def feed_items(spark: SparkSession, landed_dir: str) -> DataFrame:
    return news.feed_items(_landed(spark, landed_dir)("feed_polls"))


def news_keywords(spark: SparkSession, landed_dir: str) -> DataFrame:
    return news.news_keywords(news.feed_items(_landed(spark, landed_dir)("feed_polls")))


def headline_sentiment(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _scored_news(_landed(spark, landed_dir))


def news_ticker_mentions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """News items of all wires with the universe companies that titles name."""
    return _mentions(_landed(spark, landed_dir))


def _mentions(landed: foundation.Landed) -> DataFrame:
    items = news.feed_items(landed("feed_polls").unionByName(landed("company_polls")))
    return news.ticker_mentions(items, landed("company_names"), landed.universe(), landed("lexicon"))


def daily_sentiment(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _daily(_landed(spark, landed_dir))


def sentiment_asof(spark: SparkSession, landed_dir: str, max_age: int = 3) -> DataFrame:
    landed = _landed(spark, landed_dir)
    return news.sentiment_asof(landed.clean_prices(), _daily(landed), max_age)


def keyword_daily_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    return news.keyword_daily_counts(_scored_news(_landed(spark, landed_dir)))


def feed_quality_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    return news.feed_quality_report(_landed(spark, landed_dir)("feed_polls"))


def news_events_load(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Store keyword-matched, scored news by id; the earliest copy wins."""
    return foundation.news_events_load(_landed(spark, landed_dir), _store(spark, "news"))

"""Stream against batch, restart from a checkpoint, and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickerlake.plans import jobs
from tickerlake.sources.landed import read_landed


def landed_in_small_files(spark, folder) -> str:
    """Polls dealt over many files, each spanning the whole time."""
    landed = data_dir("sf0.01")
    read_landed(spark, landed, "feed_polls").repartition(6).write.parquet(f"{folder}/feed_polls.parquet")
    read_landed(spark, landed, "lexicon").write.parquet(f"{folder}/lexicon.parquet")
    return str(folder)


ODD_JOBS = ["prices_normalise", "bar_quality_report", "indicators_build", "signal_votes", "universe_build",
            "oil_prices_load", "sector_sensitivity", "feed_items", "headline_sentiment", "screener_run",
            "tse_sector_indices_load", "sector_history_load", "constituent_changes", "feed_quality_report"]

KEYS = {"prices_normalise": ["ticker", "date"], "indicators_build": ["ticker", "date"],
        "signal_votes": ["ticker", "date"], "universe_build": ["ticker"], "oil_prices_load": ["date"],
        "feed_items": ["id"], "headline_sentiment": ["id"], "screener_run": ["ticker", "date"]}


@pytest.mark.parametrize("name", ODD_JOBS)
def test_odd_tables_run_with_unique_keys(spark, name):
    odd = data_dir("odd")
    df = getattr(jobs, name)(spark, odd)
    n = df.count()
    keys = KEYS.get(name)
    if keys:
        assert df.select(*keys).distinct().count() == n
        assert df.where(" or ".join(f"{k} is null" for k in keys)).count() == 0

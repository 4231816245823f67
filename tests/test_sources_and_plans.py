"""CSV index histories, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from tickerlake.plans import jobs
from tickerlake.sources.index_csv import read_index_histories_csv, read_index_history_csv


def test_index_history_csv(spark, tmp_path):
    path = tmp_path / "series.csv"
    # A made-up index history with a bad date, a missing close and a repeat.
    path.write_text("Date,Open,Close\n2024-01-04,1,100.5\n2024-01-05 00:00:00,1,101\n"
                    "bad,1,5\n2024-01-08,1,\n2024-01-05,1,101\n", encoding="utf-8")
    rows = sorted(read_index_history_csv(spark, str(path), "US", "energy", "Stooq").collect())
    assert [(r.date, r.index_value, r.market, r.sector, r.source) for r in rows] == [
        (dt.date(2024, 1, 4), 100.5, "US", "energy", "Stooq"), (dt.date(2024, 1, 5), 101.0, "US", "energy", "Stooq")]
    other = tmp_path / "noclose.csv"
    other.write_text("Date,Open\n2024-01-04,1\n", encoding="utf-8")
    assert read_index_history_csv(spark, str(other), "US", "x", "y").count() == 0


def test_many_csv_histories_take_a_fixed_number_of_jobs(spark, tmp_path):
    """Files of made-up closes whose headers name the columns in different places."""
    headers = ["Date,Close", "close,Open,DATE", '"Date","Note","Close"']
    rows = ["2024-01-04,{v}", "{v},1,2024-01-04", '2024-01-04,"a, ""b""",{v}']
    for i in range(60):
        folder = tmp_path / f"series {i}%"
        folder.mkdir()
        (folder / "part.csv").write_text(f"{headers[i % 3]}\n{rows[i % 3].format(v=i + 0.5)}\n", encoding="utf-8")
    paths = {f"s{i}": str(tmp_path / f"series {i}%") for i in range(60)}
    tags = {f"s{i}": ("US", f"sector {i}", "made up") for i in range(59)}

    def read(n: int) -> tuple[int, dict[str, float]]:
        group = f"csv-{n}"
        spark.sparkContext.setJobGroup(group, group)
        found = read_index_histories_csv(spark, {k: paths[k] for k in list(paths)[:n]}, tags).collect()
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return jobs_run, {r.sector: r.index_value for r in found}

    few, many = read(5), read(60)
    assert many[1] == {f"sector {i}": i + 0.5 for i in range(59)}
    assert many[0] <= few[0] + 1


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["signal_votes", "technical_scores", "bar_quality_report", "ticker_coverage",
                                  "headline_sentiment", "top_picks", "liquidity_filter", "sentiment_asof"])
def test_fact_table_plans(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    # No row-at-a-time or scalar Python UDFs; Python only in grouped or
    # per-partition pandas stages.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # No window or shuffle that funnels a fact table into one partition.
    assert "SinglePartition" not in plan


def test_indicators_use_one_shuffle_after_cleaning(spark):
    plan = plan_text(jobs.signal_votes(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FlatMapGroupsInArrow") == 1

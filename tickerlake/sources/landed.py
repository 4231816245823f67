"""Read landed tables with their explicit schemas.

A landed dataset is a Parquet file or folder named ``<name>.parquet`` below a
landing folder.  Reading with the registered schema keeps jobs independent of
what the writer happened to infer (for example ``timestamp_ntz``), and lets
Parquet push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import landed_schema


def landed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table.

    Columns are found by name, in any order; one that was not landed is NULL.
    """
    return spark.read.schema(landed_schema(name)).parquet(landed_path(base_dir, name))

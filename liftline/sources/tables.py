"""Readers for the raw tables, each a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from liftline.runtime import map_parallel

RAW_TABLES = ("loyalty_members", "products", "purchases", "uplift_train", "uplift_test")
FEATURE_SOURCES = ("loyalty_members", "purchases", "products")
PURCHASE_SHARDS = ("purchases", "purchases_delta")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, listing their files in parallel."""
    return map_parallel(spark, lambda name: read_table(spark, data_dir, name), names)


def register_views(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES
) -> None:
    """Register raw tables as temporary views for ``spark.sql``."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)

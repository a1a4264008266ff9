"""Jobs that incrementally update the stored customer tables from new purchase shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftline.plans import outputs
from liftline.sources.tables import PURCHASE_SHARDS, read_tables
from liftline.sources.workspace import Workspace
from liftline.stores import FeatureStore, LifetimeStore


def lifetime_features_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: Sequence[str] = PURCHASE_SHARDS,
) -> DataFrame:
    """Upsert each new purchase shard into the lifetime table without double-counting receipts."""
    store = LifetimeStore(Workspace.open(spark, out_dir).folder(outputs.LIFETIME_STORE))
    for name, lines in zip(shards, read_tables(spark, data_dir, *shards)):
        store.merge(name, lines)
    return store.read()


def customer_features_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: Sequence[str] = PURCHASE_SHARDS,
) -> DataFrame:
    """Refresh the stored feature table with each new shard, which may advance the cutoff."""
    store = FeatureStore(Workspace.open(spark, out_dir).folder(outputs.FEATURE_STORE))
    members, products, *shard_dfs = read_tables(
        spark, data_dir, "loyalty_members", "products", *shards
    )
    for name, lines in zip(shards, shard_dfs):
        store.apply(name, lines, members, products)
    return store.read()

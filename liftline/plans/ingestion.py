"""Jobs that ingest raw table shards and export predictions as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.operators.combine import union_shards
from liftline.operators.receipts import replace_nan_with_null
from liftline.operators.targeting import with_recommendation
from liftline.plans import inputs, outputs
from liftline.runtime import create_local_df, map_parallel
from liftline.sources.ingest import ingest_if_missing
from liftline.sources.tables import (
    PURCHASE_SHARDS,
    RAW_TABLES,
    read_tables,
    get_table_path,
)
from liftline.sources.workspace import Workspace


def load_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each raw table's shards unless already stored, and return row and column counts."""
    store = Workspace.open(spark, out_dir).folder(outputs.RAW_STORE)

    def load_table(table: str) -> tuple:
        shards = PURCHASE_SHARDS if table == "purchases" else (table,)
        df, reused = ingest_if_missing(
            store, table, [get_table_path(data_dir, name) for name in shards]
        )
        return table, df.count(), len(df.columns), reused

    table_stats = map_parallel(spark, load_table, RAW_TABLES)
    return create_local_df(
        spark, table_stats, "table_name string, n_rows long, n_cols int, reused boolean"
    )


def ingest_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw tables twice to confirm that the second run reuses the stored copies."""
    root = Workspace.open(spark, out_dir).root
    return union_shards(
        load_raw_tables(spark, data_dir, root).selectExpr(f"{run} AS run_number", "*")
        for run in (1, 2)
    )


def union_purchase_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the purchase shards by column name, keeping all rows and replacing NaN with null."""
    return replace_nan_with_null(
        union_shards(read_tables(spark, data_dir, *PURCHASE_SHARDS))
    )


def predictions_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the logged predictions with their recommendations as CSV, and read the export back."""
    out = Workspace.open(spark, out_dir)
    predictions = with_recommendation(inputs.load_holdout_predictions(spark, data_dir))
    out.write_csv(outputs.PREDICTIONS_CSV, predictions)
    return out.read_csv(outputs.PREDICTIONS_CSV, predictions.schema)

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, struct, xxhash64

from liftline.functions.expressions import quoted
from liftline.operators.combine import bloom_semi_join, bloom_anti_join
from liftline.runtime import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum row count for broadcasting a table of short rows.
MAX_BROADCAST_ROWS = 1_000_000

# A row whose string form is longer, e.g. one with a large array, counts as several short rows.
SHORT_ROW_BYTES = 128


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already used in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace one column per struct field, evaluating the struct once per row."""
    temp_col = unique_column_name(rows, "record")
    with_struct = rows.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key() -> Column:
    """Build a null-safe join key that distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def is_broadcastable(n_rows: int) -> bool:
    """Return whether ``n_rows`` short rows are within the broadcast limit."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit; otherwise return ``rows`` as is."""
    return broadcast(rows) if is_broadcastable(n_rows) else rows


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    materialized = materialize(rows)
    return broadcast_if_small(materialized, _estimate_row_equivalents(materialized))


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and non-matches with a Bloom filter, without a shuffle.

    ``keys`` is a materialized single-column table. Only the possible matches need an exact join,
    so dropping a small fraction of a corpus shuffles little text.
    """
    packed = rows.select(*keys.columns, struct(*map(quoted, rows.columns)).alias("row"))
    candidates = bloom_semi_join(packed, keys)
    unmatched = bloom_anti_join(packed, keys)
    return candidates.select("row.*"), unmatched.select("row.*")


def with_lookup(rows: DataFrame, lookup: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join a two-column ``lookup`` table (unique key, value); unmatched rows get null.

    A small table is broadcast. Otherwise, hot keys, whose ``count`` exceeds half a task's share of
    the rows, are salted into buckets of about that size. There are at most two hot keys per task.
    Spark would not split these skewed keys itself if the next step groups or joins on the same key.
    """
    key, value = lookup.columns
    lookup_key, salt_col, replica_col = (
        unique_column_name(rows, f"lookup_{suffix}")
        for suffix in ("key", "part", "copy")
    )
    materialized = materialize(lookup.toDF(lookup_key, value))
    key_matches = col(key) == col(lookup_key)
    if is_broadcastable(_estimate_row_equivalents(materialized)):
        return rows.join(broadcast(materialized), key_matches, "left").drop(lookup_key)

    n_rows = counts.agg(F.sum("count")).first()[0] or 1
    n_salts = ceil(
        col("count") / n_rows * 2 * get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = counts.select(
        col(key).alias(lookup_key), n_salts.alias(salt_col)
    ).filter(col(salt_col) > 1)
    hot_keys = broadcast(materialize(hot_keys))
    salted = rows.join(hot_keys, key_matches, "left").drop(lookup_key)
    # Salt by partition id: unlike a hash, it spreads duplicate rows, and it is stable on retry.
    salted = salted.withColumn(
        salt_col, expr(f"spark_partition_id() % nvl({salt_col}, 1)")
    )
    explode_salts = f"explode(sequence(0, nvl({salt_col}, 1) - 1)) AS {replica_col}"
    replicated = materialized.join(hot_keys, lookup_key, "left").selectExpr(
        lookup_key, value, explode_salts
    )
    salt_matches = col(salt_col) == col(replica_col)
    return salted.join(replicated, key_matches & salt_matches, "left").drop(
        lookup_key, salt_col, replica_col
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_equivalents(df: DataFrame) -> int:
    row_weight = f"ceil(octet_length(string(struct(*))) / {SHORT_ROW_BYTES})"
    return df.selectExpr(f"nvl(sum({row_weight}), 0)").first()[0]

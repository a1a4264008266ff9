"""Unions by column name, null-safe joins, and Bloom filter joins that avoid a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from liftline.functions.expressions import named_columns, quoted

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. The false positive
# rate stays below 1% for up to ten million keys.
FILTER_WORDS = 1 << 22


def union_shards(shards: Iterable[DataFrame]) -> DataFrame:
    """Union shards by column name without deduplicating. Missing columns are filled with null."""
    return reduce(
        lambda acc, shard: acc.unionByName(shard, allowMissingColumns=True), shards
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe semi join on the columns of ``keys``. The result may include false positives.

    ``df`` is not shuffled: the keys are hashed into a fixed-size Bloom filter, which is
    broadcast. A very large key set only raises the false positive rate.
    """
    return _bloom_join(df, keys, "semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys, "anti")


def find_new_rows(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows of ``incoming`` that are not in the much larger ``history``.

    The history is pre-filtered with a Bloom filter, so the exact anti join shuffles only
    candidate matches.
    """
    candidates = bloom_semi_join(
        history.select(*map(quoted, incoming.columns)), incoming
    )
    return join_null_safe(incoming, candidates, incoming.columns, "anti")


def _bloom_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    column_types = {field.name: field.dataType for field in df.schema}
    key_hash = xxhash64(
        *(col(quoted(name)).cast(column_types[name]) for name in keys.columns)
    )
    word_index = f"shiftright(_hash, 18) & {FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hashes_by_word = keys.select(key_hash.alias("_hash")).groupBy(
        *named_columns(_word=word_index)
    )
    bloom_filter = broadcast(
        hashes_by_word.agg(*named_columns(_bits=f"bit_or({bitmask})"))
    )
    might_contain = expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0")
    return (
        df.withColumn("_hash", key_hash)
        .join(bloom_filter, might_contain, how)
        .drop("_hash")
    )

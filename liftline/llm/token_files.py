"""Store token ids as fixed-length sequences in Arrow files, for zero-copy reads during training.

A token folder contains ``shards/*.arrow`` and a Parquet ``manifest``. Each shard is an Arrow IPC
file: uncompressed record batches plus a footer with their offsets. All batches except a shard's
last have the same row count, so locating a sequence takes one division. The row schema is:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false for padding in a shard's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents ending in the sequence and their exclusive end offsets.

Each task attempt writes a uniquely named file, and Spark commits the manifest, which lists only
successful attempts. A lost executor can leave an orphaned file but cannot corrupt the dataset.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from liftline.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    limit_arrow_batch_size,
    cache_per_worker,
    iter_runs,
    slice_by_bytes,
)
from liftline.llm.vocabulary import (
    PreTokenizer,
    is_byte_level_bpe,
    load_tokenizer,
    map_chunks,
    read_tokenizer,
    to_byte_level,
)
from liftline.operators.ranking import with_rank
from liftline.runtime import materialize
from liftline.schema import require_columns
from liftline.sources import files

SLICE_BYTES = 5 << 20
SHARDS_PER_BLOCK = 1_000

_SHARD_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"
_MANIFEST_SCHEMA = f"shard int, {_SHARD_SCHEMA}"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, input_ids array<int>"
_CHECKSUM_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

_OUT_OF_ORDER_MESSAGE = (
    "the rows are no longer in their stored order; name the order to write them in"
)

# Document ids, their concatenated token ids, and each document's end offset.
EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenFileLayout:
    """The sequence length, batch size and end-of-document token id of the token files."""

    sequence_length: int = 2_048
    sequences_per_batch: int = 256
    end_id: int = 0

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.sequences_per_batch) < 1 or self.end_id < 0:
            raise ValueError(
                "lengths must be positive, and the end id must not be negative"
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    order: Sequence[str | Column] | None = ("doc_id",),
    tokenizer_path: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize documents, write packed sequences to ``folder`` in ``order``, and return the manifest.

    Null or empty text produces only the end id. Long texts span multiple sequences and are never
    truncated. Null sort keys come last, ties are broken by a hash of the text, and rows are not
    deduplicated. Other columns are ignored, and an empty table produces an empty manifest. Each
    sorted partition becomes one shard. Raises ``FileExistsError`` if a manifest already exists.

    With ``order=None``, the input order is preserved without a shuffle. For a file-backed table,
    that is by file name and row index, with one shard per file split. The job fails if the rows
    have been reordered since they were read.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"a manifest already exists in {folder}")
    definition = read_tokenizer(spark, tokenizer_path)
    vocab_size = (
        max(*load_tokenizer(definition).get_vocab().values(), layout.end_id) + 1
    )
    dtype = np.uint16 if vocab_size <= 1 << 16 else np.uint32
    make_encoder = (
        _make_chunk_encoder if is_byte_level_bpe(definition) else _make_text_encoder
    )
    get_encoder = cache_per_worker(spark, lambda: make_encoder(definition, dtype))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, part), group in groupby(
            _group_by_file_split(batches), itemgetter(0)
        ):
            documents = _encode_documents(
                map(itemgetter(1), group), get_encoder(), layout.end_id
            )
            shard = _write_shard(_pack_documents(documents, layout), folder)
            yield shard.append_column("path", [path]).append_column("part", [part])

    ordered_df = _select_in_order(docs, order)
    shards_df = materialize(
        ordered_df.mapInArrow(write_shards, f"{_SHARD_SCHEMA}, path string, part long")
    )
    if not shards_df.groupBy("path", "part").count().filter("count > 1").isEmpty():
        raise ValueError(_OUT_OF_ORDER_MESSAGE)
    # Sort by length first: part numbers are padded to only five digits, so longer names come later.
    ranked_df = with_rank(shards_df, [F.length("path"), "path", "part"])
    manifest_df = ranked_df.selectExpr(
        "int(rank - 1) AS shard", *shards_df.drop("path", "part").columns
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``file``, counts and global token offset ``start``."""
    shards_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards_df = shards_df.withColumn("block", expr(f"shard div {SHARDS_PER_BLOCK}"))
    blocks_df = shards_df.groupBy("block").agg(F.sum("n_tokens").alias("n_tokens"))

    def sum_preceding_tokens(window: Window) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    # The always-true partition key avoids Spark's unpartitioned window warning on these few rows.
    block_offset = sum_preceding_tokens(
        Window.partitionBy(col("block") >= 0).orderBy("block")
    )
    joined_df = shards_df.join(
        blocks_df.select("block", block_offset.alias("start")), "block"
    )
    start = col("start") + sum_preceding_tokens(
        Window.partitionBy("block").orderBy("shard")
    )
    return joined_df.withColumn("start", start).drop("block")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``input_ids``."""

    def to_token_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return _read_shard_documents(spark, folder, to_token_lists, _DOCUMENT_SCHEMA)


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_documents``, but return ``ids_crc32``, the CRC-32 of the little-endian uint32 ids."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1])), pa.int64()
        )

    return _read_shard_documents(spark, folder, compute_checksums, _CHECKSUM_SCHEMA)


class TokenShard:
    """A random-access reader for the sequences of one shard. Local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        filesystem, location = _resolve_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(location)
            if is_local
            else filesystem.open_input_file(location)
        )
        self._file = pa.ipc.open_file(self._source)
        last_index = self._file.num_record_batches - 1
        self._batch_rows = self._file.get_batch(0).num_rows
        self._n_rows = (
            last_index * self._batch_rows + self._file.get_batch(last_index).num_rows
        )

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *error: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._n_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of one sequence's token ids and attention mask."""
        batch_index, row = divmod(range(self._n_rows)[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[EncodedDocuments]:
        """Yield the shard's documents in order, grouped by the record batch in which they end."""
        pending_ids: list[np.ndarray] = []
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            n_pending = sum(map(len, pending_ids))
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            if len(rows):
                row_starts = n_pending + rows * batch["input_ids"].type.list_size
                ends = row_starts + batch["doc_ends"].flatten().to_numpy()
                ids = np.concatenate(pending_ids)
                yield batch["doc_ids"].flatten(), ids[: ends[-1]], ends
                pending_ids = [ids[ends[-1] :]]


def _select_in_order(
    docs: DataFrame, order: Sequence[str | Column] | None
) -> DataFrame:
    """Select ``doc_id`` and ``text``, sorted by ``order``.

    If ``order`` is None, skip the sort and add the file path, split and row index when available.
    """
    columns = [col("doc_id").cast("long"), "text"]
    if order is not None:
        return docs.orderBy(*map(asc_nulls_last, order), xxhash64("text")).select(
            *columns
        )
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return docs.select(*columns)
    # Spark assigns files to partitions by size, not name, so partition ids do not reflect order.
    fields = ("file_path", "file_block_start", "row_index")
    return docs.select(*columns, *(metadata[name].alias(name) for name in fields))


def _group_by_file_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield batch slices keyed by source file split, or by partition id without file metadata.

    Raises ``ValueError`` unless each split's rows are contiguous and in order.
    """
    seen_splits = set()
    current_split = None
    last_row = -1
    for batch in batches:
        if "row_index" not in batch.schema.names:
            yield ("", TaskContext.get().partitionId()), batch
            continue
        paths = batch["file_path"]
        split_starts = batch["file_block_start"].to_numpy()
        for start, end in iter_runs(
            split_starts * len(batch) + paths.dictionary_encode().indices.to_numpy()
        ):
            split_key = (paths[start].as_py(), int(split_starts[start]))
            row_indices = batch["row_index"][start:end].to_numpy()
            out_of_order = (
                row_indices[0] < last_row
                if split_key == current_split
                else split_key in seen_splits
            )
            if out_of_order or (np.diff(row_indices) < 0).any():
                raise ValueError(_OUT_OF_ORDER_MESSAGE)
            seen_splits.add(split_key)
            current_split = split_key
            last_row = row_indices[-1]
            yield split_key, batch[start:end]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    scheme, _, rest = str(path).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if not rest.startswith("/"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _make_chunk_encoder(definition: str, dtype: type) -> Callable:
    """Build an encoder that caches token ids per word to avoid re-tokenizing repeated words."""
    tokenizer = load_tokenizer(definition)
    pre_tokenizer = PreTokenizer(tokenizer)
    tokenize = tokenizer.model.tokenize
    typecode = np.dtype(dtype).char

    def encode_chunk(chunk: str) -> bytes:
        if pre_tokenizer.special.search(chunk):
            return array(
                typecode, tokenizer.encode(chunk, add_special_tokens=False).ids
            ).tobytes()
        pieces = pre_tokenizer.pieces(chunk)
        if len(pieces) == 1:
            return array(
                typecode, [token.id for token in tokenize(to_byte_level(chunk))]
            ).tobytes()
        return b"".join(map(chunk_cache.__getitem__, pieces))

    chunk_cache = BoundedCache(encode_chunk)
    return lambda texts: map_chunks(texts, chunk_cache, dtype)


def _make_text_encoder(definition: str, dtype: type) -> Callable:
    """Build an encoder that tokenizes one text at a time and supports any tokenizer type."""
    tokenizer = load_tokenizer(definition)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), dtype), lengths_to_offsets(
            map(len, ids)
        )

    return encode


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encode: Callable, end_id: int
) -> Iterator[EncodedDocuments]:
    for batch in batches:
        for start, end in slice_by_bytes(batch["text"], SLICE_BYTES):
            ids, offsets = encode(batch["text"][start:end].fill_null(""))
            ends = offsets[1:] + np.arange(1, len(offsets))
            yield batch["doc_id"][start:end], np.insert(ids, offsets[1:], end_id), ends


def _pack_documents(
    documents: Iterator[EncodedDocuments], layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of documents into full record batches, plus a final batch for the remainder."""
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    doc_ids, ids, ends = next(documents)
    while True:
        while len(ids) > tokens_per_batch:
            n_ended = np.searchsorted(ends, tokens_per_batch, "right")
            yield _build_sequence_batch(
                doc_ids[:n_ended],
                ids[:tokens_per_batch],
                ends[:n_ended],
                layout.sequence_length,
            )
            doc_ids = doc_ids[n_ended:]
            ids = ids[tokens_per_batch:]
            ends = ends[n_ended:] - tokens_per_batch
        if (next_documents := next(documents, None)) is None:
            break
        next_doc_ids, next_ids, next_ends = next_documents
        ends = np.concatenate([ends, len(ids) + next_ends])
        doc_ids = pa.concat_arrays([doc_ids, next_doc_ids])
        ids = np.concatenate([ids, next_ids])
    yield _build_sequence_batch(doc_ids, ids, ends, layout.sequence_length)


def _build_sequence_batch(
    doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, length), "right"
    ).astype(np.int32)
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            list_offsets, ((ends - 1) % length + 1).astype(np.int32)
        ),
    }
    return pa.record_batch(columns)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str) -> pa.RecordBatch:
    """Write one shard file and return its relative path and counts for the manifest."""
    relative_path = f"shards/{uuid.uuid4().hex}.arrow"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(f"{root}/shards")
    first_batch = next(batches)
    n_documents = n_tokens = n_sequences = 0
    with filesystem.open_output_stream(f"{root}/{relative_path}") as sink:
        with pa.ipc.new_file(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                n_documents += len(batch["doc_ends"].flatten())
                n_tokens += batch["attention_mask"].flatten().true_count
                n_sequences += batch.num_rows
    counts = {
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }
    return pa.record_batch({"file": [relative_path], **counts})


def _read_shard_documents(
    spark: SparkSession, folder: str, describe: Callable, schema: str
) -> DataFrame:
    """Return one row per document, with ``describe`` computing the last column from token ids."""
    folder = files.qualify_path(spark, folder)
    column_names = [field.split()[0] for field in schema.split(", ")]

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with TokenShard(f"{folder}/{entry['file']}") as shard:
                for doc_ids, ids, ends in shard.documents():
                    offsets = np.concatenate([[0], ends])
                    columns = [
                        doc_ids,
                        start + offsets[:-1],
                        np.diff(offsets),
                        describe(ids, offsets),
                    ]
                    yield pa.record_batch(columns, names=column_names)
                    start += len(ids)

    shards_df = read_manifest(spark, folder).select("file", "start")
    n_tasks = min(shards_df.count(), 4 * spark.sparkContext.defaultParallelism)
    return shards_df.repartition(max(n_tasks, 1)).mapInArrow(read_shards, schema)

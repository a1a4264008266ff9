"""Tests for token files: exact round trips against the tokenizers library, and random access."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import desc

from liftline.llm import jobs, token_files
from liftline.llm.token_files import (
    TokenFileLayout,
    TokenShard,
    read_documents,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_encoder,
    generate_text,
    get_tokenizer_path,
)
from tests.support import settings, query_duckdb

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n_words, n_words) for n_words in (*range(30), 3_000)),
    None,
]
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_documents(texts, encode, end_id=0):
    encoded_docs = [[*encode(text), end_id] for text in texts]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (i, start, len(token_ids), token_ids)
        for i, (token_ids, start) in enumerate(zip(encoded_docs, starts))
    ]


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        ("byte_bpe_50k.json", TokenFileLayout()),
        ("byte_bpe_50k.json", TokenFileLayout(1, 1)),
        ("byte_bpe_50k.json", TokenFileLayout(7, 3, end_id=70_000)),
        ("word_bpe_49k.json", TokenFileLayout(16, 2, end_id=49_407)),
    ],
)
def test_round_trip(spark, tmp_path, monkeypatch, name, layout):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 100)
    monkeypatch.setattr(token_files, "SHARDS_PER_BLOCK", 3)
    output_dir = str(tmp_path / "with space")
    docs_df = documents(spark, TEXTS).repartition(3)
    tokenizer_path = get_tokenizer_path(name)
    with settings(spark, NO_COALESCING):
        manifest_df = write_token_files(
            docs_df, output_dir, tokenizer_path=tokenizer_path, layout=layout
        )
    assert manifest_df.selectExpr("count(*) > 3", "sum(n_documents)").first() == (
        True,
        len(TEXTS),
    )
    expected = expected_documents(TEXTS, load_reference_encoder(name), layout.end_id)
    assert sorted(read_documents(spark, output_dir).collect()) == expected


def test_preserves_stored_row_order_across_file_splits(spark, tmp_path):
    texts = [generate_text(40 + doc_id, doc_id) for doc_id in range(300)]
    table = documents(spark, texts).toArrow()
    (tmp_path / "docs").mkdir()
    for part, rows in {
        99_998: table[:5],
        99_999: table[5:10],
        100_000: table[10:],
    }.items():
        pq.write_table(
            rows, tmp_path / "docs" / f"part-{part}.parquet", row_group_size=20
        )
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "50k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_splits_conf):
        stored_df = spark.read.parquet(str(tmp_path / "docs"))
        assert write_token_files(stored_df, tmp_path, order=None).count() > 4
    assert sorted(read_documents(spark, tmp_path).collect()) == expected_documents(
        texts, load_reference_encoder()
    )


@pytest.mark.parametrize(
    "mix_up",
    [lambda df: df.orderBy(desc("doc_id")), lambda df: df.repartition(2, "doc_id")],
)
def test_raises_when_stored_row_order_is_lost(spark, out, mix_up):
    stored_df = out.write_table("docs", documents(spark, TEXTS).coalesce(1))
    with pytest.raises(
        (ValueError, PythonException), match="no longer in their stored order"
    ):
        write_token_files(mix_up(stored_df), out.path("tokens"), order=None)
    assert not out.has("tokens/manifest")


def test_random_access_to_sequences_is_zero_copy(spark, tmp_path):
    manifest_df = write_token_files(
        documents(spark, TEXTS[-2:-1]), tmp_path, layout=TokenFileLayout(64, 4)
    )
    (entry,) = manifest_df.collect()
    token_stream = [*load_reference_encoder()(TEXTS[-2]), 0]
    schema = pa.ipc.open_file(tmp_path / entry.file).schema
    assert schema.types[:2] == [pa.list_(pa.uint16(), 64), pa.list_(pa.bool_(), 64)]
    with TokenShard(str(tmp_path / entry.file)) as shard:
        assert len(shard) == entry.n_sequences == -(-len(token_stream) // 64)
        baseline_bytes = pa.total_allocated_bytes()
        for index in (len(shard) - 1, 0, 5, 4):
            ids, mask = shard[index]
            assert (
                pa.total_allocated_bytes() <= baseline_bytes and not ids.flags.owndata
            )
            assert (
                len(ids) == 64
                and ids[mask.to_pylist()].tolist() == token_stream[64 * index :][:64]
            )
        with pytest.raises(IndexError):
            shard[len(shard)]


def test_ignores_orphan_files_and_does_not_overwrite_completed_output(spark, tmp_path):
    write_token_files(documents(spark, ["one"]), tmp_path)
    # Simulate a partial file left by a task on a lost executor.
    (tmp_path / "shards" / "000000-lost.arrow").write_bytes(b"ARROW1 half a file")
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(documents(spark, ["two", "three"]), tmp_path)
    assert read_documents(spark, tmp_path).collect() == expected_documents(
        ["one"], load_reference_encoder()
    )


def test_token_export_on_sample_data(spark, sample_dir, out):
    texts = [
        row["text"]
        for row in query_duckdb(sample_dir, "FROM documents ORDER BY doc_id")
    ]
    expected = [
        (*metadata, zlib.crc32(np.array(token_ids, "<u4")))
        for *metadata, token_ids in expected_documents(texts, load_reference_encoder())
    ]
    assert sorted(jobs.token_export(spark, sample_dir, out.root).collect()) == expected
    assert list(Path(out.path(jobs.TOKEN_FOLDER)).glob("shards/*.arrow"))

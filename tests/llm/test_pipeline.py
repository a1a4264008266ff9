"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from liftline.llm import jobs, token_files
from liftline.runtime import create_local_df
from liftline.sources.tables import get_table_path
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    documents,
    load_reference_encoder,
    generate_multilingual_docs,
    generate_text,
)
from tests.support import settings


def read_stage_doc_ids(out, stage):
    part_files = sorted(Path(out.path(f"tables/{stage}")).glob("*.parquet"))
    return [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]


def test_each_stage_output_propagates_to_token_files(spark, tmp_path, out):
    benchmark_text = generate_text(30, "item")
    langs = enumerate(["aa", "bb"] * 60)
    clean = [
        (i, generate_text(200, i, lang), lang, f"s{i % 3}", 0) for i, lang in langs
    ]
    unknown_lang = [
        (i, text, None, "s0", 0) for i, text in enumerate([None, "1 2 3", "汉字"], 200)
    ]
    duplicates = [
        (300, clean[0][1], "aa", "s1", 0),
        (301, clean[2][1].upper() + "\n", "aa", "s1", 0),
    ]
    contaminated = [
        (400, f"{generate_text(99, 'before')} {benchmark_text}", "aa", "s2", 0)
    ]
    docs_df = create_local_df(
        spark, clean + unknown_lang + duplicates + contaminated, DOCUMENT_SCHEMA
    )
    docs_df.write.parquet(get_table_path(tmp_path, "documents"))
    create_local_df(spark, [(0, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        get_table_path(tmp_path, "benchmark")
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output_rows = (
            corpus_pipeline.run(spark, str(tmp_path), out.root)
            .orderBy("start")
            .collect()
        )

    stage_doc_ids = (
        read_stage_doc_ids(out, name) for name, _ in corpus_pipeline.STAGES
    )
    identified_ids, deduped_ids, decontaminated_ids, mixed_ids, _ = stage_doc_ids
    assert sorted(identified_ids) == [*range(120), 300, 301, 400]
    assert sorted(deduped_ids) == [*range(120), 400]
    assert sorted(decontaminated_ids) == [*range(120)]
    assert Counter(doc_id % 3 for doc_id in mixed_ids) == {0: 80, 1: 33, 2: 67}
    assert [row.doc_id for row in output_rows] == mixed_ids != sorted(mixed_ids)
    encode = load_reference_encoder()
    for row in token_files.read_documents(spark, out.path(jobs.TOKEN_FOLDER)).collect():
        assert row.input_ids == [*encode(clean[row.doc_id][1]), 0]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), out.root)


def write_data_dir(data_dir, docs_df):
    docs_df.write.parquet(get_table_path(data_dir, "documents"))
    create_local_df(docs_df.sparkSession, [], BENCHMARK_SCHEMA).write.parquet(
        get_table_path(data_dir, "benchmark")
    )
    return str(data_dir)


def test_training_order_is_unchanged_by_materializing_the_mix(spark, small_dir, out):
    docs_df = out.write_table(
        "docs", documents(spark, [generate_text(30, seed) for seed in range(100)])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = corpus_pipeline.mix_sources(spark, docs_df, small_dir)
        expected = [row.doc_id for row in mixed_df.collect()]
        for input_df in (mixed_df, out.write_table("mixed", mixed_df)):
            output_df = corpus_pipeline.write_tokens(
                spark, input_df, small_dir
            ).orderBy("start")
            assert (
                [row.doc_id for row in output_df.collect()]
                == expected
                != sorted(expected)
            )


def test_unlabelled_corpus_raises_instead_of_dropping_all_rows(spark, small_dir):
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.identify_language(
            spark, documents(spark, ["a text"], lang=None), small_dir
        )


def test_keeps_all_documents_in_corpus_with_250_languages(spark, tmp_path):
    docs_df = generate_multilingual_docs(spark, n_each=4)
    output_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, docs_df))
    assert {row.doc_id for row in output_df.collect()} == set(range(docs_df.count()))


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, documents(spark, []))
        ).collect()
        == []
    )

"""Pipeline from raw documents to training token files. Entry point: ``run(spark, data_dir)``.

Each stage takes ``(spark, docs, data_dir)``. Its output is written to Parquet and becomes the next
stage's ``docs``, so losing an executor recomputes at most one stage. Every stage but the last
passes rows through unmodified, including extra columns of any name. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.llm import (
    curriculum,
    decontamination,
    jobs,
    language,
    near_duplicates,
    token_files,
)
from liftline.sources.tables import read_table
from liftline.sources.workspace import Workspace


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language identifier on labelled documents and drop those that clearly match no language.

    Texts are scored without truncation, and null or empty texts are dropped. Nulls in other
    columns, duplicate ids, duplicate rows and ties between languages never cause a row to be
    dropped. Raises ``ValueError`` if there are texts but none is labelled.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts are compared without truncation. Null and empty texts are duplicates of each other, as are
    identical rows. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``.

    Texts are searched without truncation, and null or empty texts are kept. Each row is checked on
    its own text, even if its id is null or duplicated, so identical rows get the same outcome.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents in training order, one row per time the standard mix samples them.

    Null is treated as a separate source. Null or empty texts have size 0, and long texts are never
    split. Duplicate rows count as separate documents, and ordering ties are broken by id.
    """
    return curriculum.sort_in_training_order(docs, jobs.STANDARD_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token files in input order and return the per-document checksums read back from them.

    The order is the same whether or not the previous stage was persisted. Every row is written,
    including duplicate rows and rows with null or duplicate ids. A null or empty text yields only
    the end-of-text token, a long text spans multiple sequences, and other columns are ignored.
    """
    token_dir = Workspace.open(spark, out_dir).path(jobs.TOKEN_FOLDER)
    token_files.write_token_files(docs, token_dir, order=None)
    return token_files.read_checksums(spark, token_dir)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing the stage tables and token files to ``out_dir``.

    Raises ``FileExistsError`` if token files already exist, as a training job may be reading them.
    """
    workspace = Workspace.open(spark, out_dir)
    if workspace.has(jobs.TOKEN_FOLDER):
        raise FileExistsError(f"{workspace.root} has token files already")
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (export_name, export_stage) = STAGES
    for name, stage in filter_stages:
        docs = workspace.write_table(f"tables/{name}", stage(spark, docs, data_dir))
    return workspace.write_table(
        f"tables/{export_name}", export_stage(spark, docs, data_dir, workspace.root)
    )

"""Jobs that run the corpus operators on the tables in a data directory, with default settings."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from liftline.llm import (
    curriculum,
    decontamination,
    extraction,
    hard_negatives,
    infilling,
    language,
    lm_scoring,
    near_duplicates,
    page_layouts,
    quality,
    secret_scan,
    token_counts,
    token_files,
    url_filter,
)
from liftline.runtime import create_local_df
from liftline.sources.tables import read_table
from liftline.sources.workspace import Workspace

TOKEN_FOLDER = "tokens"
EXTRACTOR_FOLDER = "models/main_text"

TOKEN_LIMIT = 512

# Selects the anchor rows for hard negative mining. Candidates come from all rows.
ANCHOR_CONDITION = "vec_id % 100 = 0"

# Baseline quality rules: a document that fails any of them is unusable by any standard.
BASE_RULES = ("too_short", "repeated_passages")

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)

# Weights at the start, middle and end of training for an increasing, a decreasing and a constant
# schedule. Their integrals are 3, 1 and 2.
STANDARD_SCHEDULES = ((2.25, 3.0, 3.75), (1.75, 1.0, 0.25), (2.0, 2.0, 2.0))

# Schedules are assigned round-robin to the sources in name order.
STANDARD_MIX = curriculum.MixConfig(
    lambda sources: dict(zip(sources, cycle(STANDARD_SCHEDULES))),
    budget=1.5,
    max_epochs=2,
)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = TOKEN_LIMIT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count each document's tokens and the code points that fit within the token limit."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.with_prefix_tokens(docs, tokenizer_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        token_counts.chars_within_budget(limit).alias("n_chars_within_limit"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for known secret patterns."""
    kinds = [pattern.kind for pattern in secret_scan.SHAPES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(
            "secrets", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return secret_scan.with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions under the standard mix."""
    plan_df = curriculum.build_training_plan(
        read_table(spark, data_dir, "documents"), STANDARD_MIX
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    mix_df = plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return mix_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an item from the ``benchmark`` table."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.with_contamination(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "similarity", "item_ids")


def token_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files in id order and return per-document checksums."""
    folder = Workspace.open(spark, out_dir).path(TOKEN_FOLDER)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_path=tokenizer_path)
    return token_files.read_checksums(spark, folder)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics per document and evaluate the base rules and the full cascade."""
    docs = quality.with_statistics(read_table(spark, data_dir, "documents"))
    quality_df = quality.with_quality(
        docs, quality.plan_cascade(docs, measured=quality.STATISTIC_COLUMNS)
    )
    base_predicate = " OR ".join(quality.RULES[name] for name in BASE_RULES)
    base_failed = expr(
        quality.condition(base_predicate, quality.STATISTIC_COLUMNS)
    ).alias("base_failed")
    return quality_df.select("doc_id", *quality.STATISTIC_COLUMNS, base_failed, "kept")


def page_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Extract each page's main text using a saved model, or one trained on common layouts."""
    if model_dir is None:
        folder = Workspace.open(spark, out_dir).folder(EXTRACTOR_FOLDER)
        extractor = extraction.fit_extractor(
            page_layouts.generate_labelled_pages(spark), folder
        )
    else:
        extractor = extraction.load_extractor(Workspace.open(spark, model_dir))
    pages = extraction.with_main_text(read_table(spark, data_dir, "pages"), extractor)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the standard rules, falling back to its host's links."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = url_filter.with_url_verdict(
        read_table(spark, data_dir, "pages"), rules
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def training_triplets(
    spark: SparkSession, data_dir: str, anchors: str = ANCHOR_CONDITION
) -> DataFrame:
    """Mine (anchor, nearest positive, hard negative) triplets from the ``embeddings`` table."""
    return hard_negatives.mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), anchors
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out a seventh of them from training."""
    held_out = expr("crc32(CAST(doc_id AS STRING)) % 7 <=> 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = lm_scoring.fit_corpus_model(docs.filter("NOT held_out"))
    return lm_scoring.score_documents(
        docs, model, keep=["doc_id", "held_out"]
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.lexicon.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform and return digests of the output and restored text."""
    return infilling.with_infilling(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("fim_text", 256).alias("output_sha256"),
        sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )

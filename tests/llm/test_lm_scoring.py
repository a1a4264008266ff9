"""Tests for language-model scoring: gradients, normalisation, per-token scores, held-out texts."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from liftline.llm import jobs, jobs_sql, lm_scoring
from liftline.llm.lm_scoring import (
    CorpusTrainingConfig,
    fit_corpus_model,
    score_documents,
)
from liftline.llm.log_bilinear import END_SYMBOL, Network, Trainer
from liftline.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    collect_task_metrics,
)

SMALL_TRAINING_CONFIG = CorpusTrainingConfig(
    n_own=30, n_endings=8, n_classes=5, n_listed=60, batch_size=256, n_cycles=2
)
NETWORK = Network.of(np.arange(1, 13), n_classes=4, context=3, width=3)


def counting(start, n_words=30):
    """Return a cyclic word sequence in which each word determines the next."""
    return " ".join(f"w{(start + i) % 20}" for i in range(n_words))


TRAINING_TEXTS = [
    *map(counting, range(600)),
    *EDGE_CASE_TEXTS * 2,
    generate_text(2_000, "rare"),
    "é" * 50 + " a",
]


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall("[^ \t-\r]+", lowered), ""]


def reference_logits(network, parameters, context):
    input_embeddings, context_weights, output_weights = network.view(
        parameters.astype(float)
    )
    return (
        output_weights[:, :-1]
        @ (input_embeddings[list(context)].ravel() @ context_weights)
        + output_weights[:, -1]
    )


def reference_probabilities(network, parameters, context):
    exp_logits = np.exp(reference_logits(network, parameters, context))
    symbol_weights, class_weights = np.split(exp_logits, [len(network.classes)])
    class_scale = (
        class_weights
        / class_weights.sum()
        / np.bincount(network.classes, symbol_weights)
    )
    return symbol_weights * class_scale[network.classes]


@pytest.fixture(scope="module")
def model(spark):
    return fit_corpus_model(documents(spark, TRAINING_TEXTS), SMALL_TRAINING_CONFIG)


def test_contexts_do_not_cross_document_boundaries():
    contexts = NETWORK.contexts(
        np.array([1, 2, 3, 4, END_SYMBOL, END_SYMBOL, 5, END_SYMBOL])
    )
    expected = [[], [1], [2, 1], [3, 2, 1], [4, 3, 2], [], [], [5]]
    assert contexts.tolist() == [
        (context + [END_SYMBOL] * 3)[:3] for context in expected
    ]


def test_gradient_matches_finite_differences_of_nce_loss():
    rng = np.random.default_rng(1)
    contexts, symbols, noise = (
        rng.integers(0, 12, shape) for shape in ((6, 3), 6, (2, 5))
    )
    frequencies = np.append(
        NETWORK.frequencies, np.bincount(NETWORK.classes, NETWORK.frequencies)
    )

    def nce_loss(parameters):
        total = 0
        for context, symbol, noise_samples in zip(
            contexts, symbols, noise.repeat(3, axis=0)
        ):
            exp_logits = np.exp(reference_logits(NETWORK, parameters, context))
            p_data = exp_logits / (exp_logits + len(noise_samples) * frequencies)
            for rows in (np.arange(12), 12 + NETWORK.classes):
                total -= (
                    np.log(p_data[rows[symbol]])
                    + np.log(1 - p_data[rows[noise_samples]]).sum()
                )
        return total

    theta = rng.normal(0, 0.5, len(NETWORK.start(rng)))
    deltas = 1e-4 * np.eye(len(theta))
    numerical_gradient = [
        (nce_loss(theta + delta) - nce_loss(theta - delta)) / 2e-4 for delta in deltas
    ]
    gradient = Trainer(NETWORK, theta).gradient(contexts, symbols, noise)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_word_probabilities_sum_to_one(model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    encoded = model.lexicon.encode(pa.array(list(counts)))
    masses = model.lexicon.masses
    prob_per_count = (
        reference_probabilities(model.network, model.parameters, (3, 2)) / masses
    )
    known_prob = prob_per_count[encoded.symbols[encoded.bounds[:-1]]] @ (
        np.array([*counts.values()]) + 1
    )
    assert known_prob + prob_per_count[model.lexicon.n_own :].sum() == pytest.approx(
        1, abs=1e-12
    )
    assert model.lexicon.n_own <= len(model.lexicon.words) <= 61 < model.counts.count()


def test_scores_match_per_token_reference(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    n_events = counts.total() + len(counts) + 1

    def reference_scores(text):
        context = (END_SYMBOL, END_SYMBOL)
        base_score = 0
        score = 0
        for token in reference_tokenize(text):
            symbol = model.lexicon.encode(pa.array([token])).symbols[0]
            prob = reference_probabilities(model.network, model.parameters, context)[
                symbol
            ]
            base_score += math.log10((counts[token] + 1) / n_events)
            score += math.log10(
                prob * (counts[token] + 1) / model.lexicon.masses[symbol]
            )
            context = (symbol, context[0])
        return (
            len(reference_tokenize(text)),
            sum(token in counts for token in reference_tokenize(text)),
            base_score,
            score,
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        counting(3).upper(),
        generate_text(20_000, "long"),
        TRAINING_TEXTS[-1],
    ]
    rows = [(i, text, None, "?", "?") for i, text in enumerate(texts)]
    docs_df = create_local_df(
        spark, rows, "word int, text string, _row long, _own string, score string"
    )
    scored_df = score_documents(docs_df, model, keep=["word", "_row", "score"])
    assert scored_df.columns == [
        "word",
        "_row",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    for row, text in zip(sorted(scored_df.collect()), texts, strict=True):
        *unigram_stats, score = reference_scores(text)
        assert row[2:5] == pytest.approx(
            unigram_stats, rel=1e-12
        ) and row.score == pytest.approx(score)


def test_model_learns_word_order(spark, model):
    words = counting(7, 60).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    scored_df = score_documents(documents(spark, texts), model)
    (ordered_score, shuffled_score), (base_score, _) = by_id(scored_df, "score"), by_id(
        scored_df, "base_score"
    )
    assert shuffled_score < base_score < 3 * ordered_score < 0


def test_training_is_independent_of_partitioning_and_arrow_batch_size(spark, model):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        refit_model = fit_corpus_model(
            documents(spark, TRAINING_TEXTS).repartition(3), SMALL_TRAINING_CONFIG
        )
    assert np.array_equal(refit_model.parameters, model.parameters)


def test_duplicate_rows_are_spread_across_pools_independently_of_partitioning(
    spark, monkeypatch
):
    def collect_pool_assignments(n_partitions):
        def fake_train_cycle(sharded_df, network, parameters, *_):
            rows = sharded_df.selectExpr(
                "spark_partition_id() AS shard", "pool", "draw"
            ).collect()
            cycles.append(rows)
            return parameters

        cycles = []
        monkeypatch.setattr(lm_scoring, "_train_cycle", fake_train_cycle)
        ids_df = spark.range(0, 3_000, 1, n_partitions).selectExpr(
            "IF(id % 3 = 0, id, NULL) doc_id"
        )
        fit_corpus_model(
            ids_df.selectExpr("*", f"'{counting(0)}' AS text"), SMALL_TRAINING_CONFIG
        )
        return [(cycle, *row) for cycle, rows in enumerate(cycles) for row in rows]

    monkeypatch.setattr(lm_scoring, "POOL_TOKENS", 4_000)
    assignments = collect_pool_assignments(7)
    assert len(set(assignments)) == len(
        assignments
    ) == 3_000 and assignments == collect_pool_assignments(2)
    assert (
        31 * max(Counter(row[:3] for row in assignments).values())
        < 1.5 * lm_scoring.POOL_TOKENS
    )


def test_save_and_load_preserves_scores(spark, model, out):
    lm_scoring.save_corpus_model(model, out)
    docs_df = documents(spark, [counting(5), generate_text(500, "unseen")])
    scored_df = score_documents(docs_df, lm_scoring.load_corpus_model(out))
    assert_same_rows(scored_df.collect(), score_documents(docs_df, model).collect())


def test_skewed_out_of_vocabulary_word_is_split_across_tasks(spark, model, tmp_path):
    text_expr = "concat('unheard ', id, ' ', -id, 'x') AS text"
    docs_df = spark.range(0, 24_000, 1, 24).selectExpr("id AS doc_id", text_expr)
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, scaled_down_conf):
        tasks = collect_task_metrics(
            spark, tmp_path / "log", score_documents(docs_df, model).collect
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 8_000
    )


def test_model_fit_on_empty_corpus_treats_all_words_as_unknown(spark):
    empty_model = fit_corpus_model(
        documents(spark, []), replace(SMALL_TRAINING_CONFIG, n_cycles=1)
    )
    assert score_documents(documents(spark, []), empty_model).collect() == []
    (row,) = score_documents(documents(spark, ["two words"]), empty_model).collect()
    assert row == pytest.approx(
        (0, 3, 0, 0, -3 * math.log10(1 + SMALL_TRAINING_CONFIG.n_endings))
    )


def test_document_likelihoods_on_sample_data(spark, sample_dir):
    scored_df = jobs.document_likelihoods(spark, sample_dir)
    assert_matches_sql(
        scored_df.drop("score", "perplexity"), sample_dir, jobs_sql.UNIGRAM_LIKELIHOODS
    )
    gain_per_token, improved_fraction = (
        scored_df.filter("held_out")
        .selectExpr(
            "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
        )
        .first()
    )
    assert gain_per_token > 0.2 and improved_fraction > 0.9

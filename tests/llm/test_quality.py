"""Tests for quality metrics (against plain Python) and the rule cascade, using synthetic texts."""

import random
import re
from collections import Counter

import pytest

from liftline.llm import jobs, quality
from liftline.llm.quality import CascadeStep
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import query_duckdb

LINES = [generate_text(12, line) for line in range(6)]
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(19, 0),
    "repeated_passages": " ".join([generate_text(30, 0)] * 2),
    "repeated_lines": "\nshare this\n".join(LINES),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(30, 0).split()),
    "odd_word_length": " ".join(
        generate_text(9, seed).replace(" ", "") for seed in range(30)
    ),
    "symbols": generate_text(60, 0).replace(" ", " #", 10),
    "shouting": generate_text(60, 0).upper(),
    "few_letters": " ".join(map(str, range(1_000, 1_060))),
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "cut_off_lines": "...\n".join(LINES),
}


def statistics(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b😀 ", "<\r\n", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "la " * 50_000,
        *LOW_QUALITY_TEXTS.values(),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(5, 120))) for _ in range(200)
    ]
    stats_df = quality.with_statistics(documents(spark, texts))
    stats_df = stats_df.select("doc_id", *quality.STATISTIC_COLUMNS)
    assert [row[1:] for row in sorted(stats_df.collect())] == list(
        map(statistics, texts)
    )


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark):
    clean_texts = [
        generate_text(20, 1),
        "\n".join(LINES),
        generate_text(40_000, 2),
        generate_text(99, 3, "cc"),
    ]
    docs_df = documents(spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts])
    cascade = quality.plan_cascade(docs_df)
    for steps in (cascade, cascade[::-1]):
        reasons = by_id(quality.with_quality(docs_df, steps), "rejected_by")
        assert reasons == [*quality.RULES, *[None] * 4]


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    slow_prefix = "sha2(repeat(text, 20000), 512) != '' AND"
    rules = {
        "idle": f"{slow_prefix} doc_id < 0",
        "slow and wide": f"{slow_prefix} doc_id % 10 < 7",
        "slow and covered": f"{slow_prefix} doc_id % 10 < 6",
        "slow and narrow": f"{slow_prefix} doc_id % 10 = 9",
        "cheap": "doc_id % 10 = 8",
    }
    cascade = quality.plan_cascade(
        documents(spark, [generate_text(5, 0)] * 400).coalesce(1), rules
    )
    assert [cascade[0].name, cascade[-1].rejection] == ["cheap", 0]
    assert cascade[1].name in ("slow and wide", "slow and covered")
    assert [step.rejection > 0 for step in cascade[:3]] == [True] * 3
    assert (
        cascade[0].rejection == pytest.approx(0.1)
        and 10 * cascade[0].cost < cascade[1].cost
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_expr = "IF(text = 'bad', raise_error('evaluated'), false)"
    cascade = [
        CascadeStep("first", "text = 'bad'", 0, 0),
        CascadeStep("trap", raising_expr, 0, 0),
    ]
    quality_df = quality.with_quality(
        documents(spark, ["bad", "ok"]).repartition(2), cascade
    )
    assert by_id(quality_df, "kept") == [False, True]


def test_filter_does_not_recompute_statistics(spark, small_dir):
    assert (
        get_executed_plan(jobs.document_quality(spark, small_dir).filter("kept")).count(
            "xxhash64"
        )
        == 1
    )


def test_document_quality_on_sample_data(spark, sample_dir):
    quality_df = jobs.document_quality(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(quality_df))
    docs = query_duckdb(
        sample_dir, "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    )
    label_matches = []
    for row, doc in zip(sorted(quality_df.collect()), docs, strict=True):
        assert row[1:6] == statistics(doc["text"])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
        if not row.base_failed and doc["quality"] is not None:
            label_matches.append(row.kept == doc["quality"])
    assert sum(label_matches) > 0.99 * len(label_matches)

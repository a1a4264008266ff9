"""Test benchmark matching against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter

import pytest

from liftline.llm import decontamination, jobs
from liftline.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    with_contamination,
)
from liftline.runtime import create_local_df
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    by_id,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import (
    settings,
    measure_shuffle_rows,
    query_duckdb,
    collect_task_metrics,
)

SHARED_PREFIX = "which of the following statements is true about"
BENCHMARK_ITEMS = [
    *(generate_text(n_words, f"item {n_words}") for n_words in (5, 6, 15, 30, 31, 60)),
    *(f"{SHARED_PREFIX} {generate_text(22, f'question {i}')}" for i in range(4)),
    "la " * 12 + generate_text(20, "chorus"),
    generate_text(25, "sharp s", "bb"),
]


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.upper())


def shingles(text):
    words = tokenize_words(text)
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_matches(texts, items):
    item_shingle_counts = [Counter(shingles(item)) for item in items]
    doc_freq = Counter(shingle for counts in item_shingle_counts for shingle in counts)
    idf_weights = {
        s: math.ceil(1000 * math.log(1 + len(items) / n)) for s, n in doc_freq.items()
    }

    def sum_weights(counts):
        return sum(n * idf_weights[shingle] for shingle, n in counts.items())

    similarities = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, counts in enumerate(item_shingle_counts):
            windows = (
                Counter(doc_shingles[i : i + counts.total()])
                for i in range(len(doc_shingles))
            )
            max_overlap = max(
                (sum_weights(window & counts) for window in windows), default=0
            )
            similarities[doc_id, item_id] = max_overlap / sum_weights(counts)
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def make_collect_action(docs_df, benchmark_df, results):
    return lambda: results.extend(
        find_benchmark_matches(docs_df, benchmark_df).collect()
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA)


@pytest.fixture(scope="module")
def edited_leaks():
    """Generate texts containing benchmark items deliberately corrupted by random edits."""
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randint(0, 2)):
            start = rng.choice([0, rng.randrange(len(words) + 1)])
            words[start : start + rng.randint(0, 3)] = ["edit"] * rng.randint(0, 2)
        padding = (generate_text(rng.choice([0, 40]), (doc_id, side)) for side in "lr")
        texts.append(f" {' '.join(words)} ".join(padding))
    return texts


def test_full_radius_matches_brute_force(spark, benchmark, edited_leaks):
    exhaustive_config = MatchConfig(radius=64, n_blocks=64)
    matches_df = find_benchmark_matches(
        documents(spark, edited_leaks), benchmark, exhaustive_config
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(matches_df)
    )
    expected = brute_force_matches(edited_leaks, BENCHMARK_ITEMS)
    assert {row[:2]: row.similarity for row in matches_df.collect()} == pytest.approx(
        expected
    )
    assert (
        40
        < sum(similarity < 1 for similarity in expected.values())
        < len(expected)
        < 350
    )


def test_default_radius_has_high_recall_on_edited_copies(
    spark, benchmark, edited_leaks
):
    matches_df = find_benchmark_matches(documents(spark, edited_leaks), benchmark)
    actual = {row[:2] for row in matches_df.collect()}
    expected = set(brute_force_matches(edited_leaks, BENCHMARK_ITEMS))
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, n_blocks=4)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, matching):
    rng = random.Random(2)
    items = [rng.getrandbits(64) for _ in range(20)]
    distances = [0, matching.radius - 1, *[matching.radius] * 20, matching.radius + 1]
    windows = [
        f ^ sum(1 << b for b in rng.sample(range(64), n))
        for f in items
        for n in distances
    ]

    def create_fingerprint_df(fingerprints, schema):
        rows = [
            (i, 1, bits - (bits >> 63 << 64)) for i, bits in enumerate(fingerprints)
        ]
        return create_local_df(spark, rows, schema)

    pairs_df = decontamination.hamming_join(
        create_fingerprint_df(windows, "window int, size int, fingerprint long"),
        create_fingerprint_df(items, "item int, size int, item_fingerprint long"),
        len(items),
        matching,
    )
    assert sorted(pairs_df.select("window", "item").collect()) == [
        (w, i)
        for w, window in enumerate(windows)
        for i, item in enumerate(items)
        if (window ^ item).bit_count() <= matching.radius
    ]


def test_matches_regardless_of_case_punctuation_and_offset(spark, monkeypatch):
    monkeypatch.setattr("liftline.llm.frames.MAX_BROADCAST_ROWS", 0)
    item = BENCHMARK_ITEMS[-1]
    rows = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    texts = [
        item.upper().replace(" ", ",\n"),
        f"{generate_text(50_000, 'long')} {item}",
        f"too short {item[:60]} {generate_text(80, 'apart')} {item[60:]}",
        None,
    ]
    flagged_df = with_contamination(
        documents(spark, texts), create_local_df(spark, rows, BENCHMARK_SCHEMA)
    )
    long_match = (True, [1, 2], 1)
    short_match = (True, [5], 1)
    no_match = (False, [], 0)
    assert [row[-3:] for row in sorted(flagged_df.collect())] == [
        long_match,
        long_match,
        short_match,
        no_match,
    ]


def test_clean_text_is_not_shuffled_for_large_benchmark(
    spark, benchmark, monkeypatch, tmp_path
):
    monkeypatch.setattr("liftline.llm.frames.MAX_BROADCAST_ROWS", 0)
    n_words, matches = 200_000, []
    docs_df = documents(
        spark,
        [
            generate_text(n_words, "clean"),
            f"{generate_text(50, 'before')} {BENCHMARK_ITEMS[3]}",
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_shuffled_rows = measure_shuffle_rows(
            spark, tmp_path / "log", make_collect_action(docs_df, benchmark, matches)
        )
    assert n_shuffled_rows < n_words / 10 and matches == [(1, 3, 1, 50)]


def test_matches_short_items_and_scripts_without_spaces(spark):
    items = [
        "Who wrote this play?",
        "two words",
        "Supercalifragilistic",
        "下列哪一项是正确的答案？",
    ]
    items += ["กรุงเทพอยู่ที่ไหน", "who wrote this play first", "东京", "?!"]
    texts = [
        f"{generate_text(9, 'a')} {item} {generate_text(9, 'b')}" for item in items
    ]
    texts += [
        "WHO, WROTE THIS PLAY",
        "who wrote this",
        "第1题：下列哪一项是正确的答案呢",
        "twowords",
    ]
    benchmark_df = create_local_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    matched_ids = by_id(
        with_contamination(documents(spark, texts), benchmark_df), "item_ids"
    )
    assert matched_ids == [[0], [1], [2], [3], [4], [0, 5], [6], [], [0], [], [3], []]


def test_repeated_shingles_are_capped_at_item_frequency_across_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "PAGE_SHINGLES", 8)
    rng = random.Random(3)
    items = [
        " ".join(rng.choices("0001", k=n_words)) for n_words in (6, 9, 9, 9, 14, 20, 30)
    ]
    texts = [" ".join(rng.choices("0001", k=rng.randrange(90))) for _ in range(60)]
    benchmark_df = create_local_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    exhaustive_config = MatchConfig(radius=64, n_blocks=64, shelf_items=1)
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark_df, exhaustive_config
    ).collect()
    assert {row[:2]: row.similarity for row in matches} == pytest.approx(
        brute_force_matches(texts, items)
    )
    assert sum(row.similarity < 1 for row in matches) > 10


def test_large_repetitive_document_has_bounded_skew_and_cpu_time(spark, tmp_path):
    items = [
        f"{generate_text(395, 'item')} 0 0 0 0 0",
        f"{generate_text(10, 'other')}{' 0' * 20}",
    ]
    matches = []
    docs_df = documents(spark, ["0 " * 500_000, f"{'0 ' * 5_000} {items[1]} 0 0 0"])
    action = make_collect_action(
        docs_df, create_local_df(spark, enumerate(items), BENCHMARK_SCHEMA), matches
    )
    tasks = collect_task_metrics(spark, tmp_path / "log", action)
    assert matches == [(1, 1, 1, 5_000)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 400_000
    )
    assert sum(task["Executor CPU Time"] for task in tasks) < 60e9


def test_drops_contaminated_rows_above_broadcast_limit(spark, benchmark, monkeypatch):
    monkeypatch.setattr("liftline.llm.frames.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("liftline.operators.combine.FILTER_WORDS", 1)
    docs_df = documents(
        spark,
        [*BENCHMARK_ITEMS, None, *(generate_text(30, seed) for seed in range(60))],
    )
    clean_rows = decontamination.drop_contaminated(docs_df, benchmark).collect()
    assert sorted(clean_rows) == docs_df.collect()[len(BENCHMARK_ITEMS) :]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = with_contamination(
        documents(spark, BENCHMARK_ITEMS), create_local_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert by_id(flagged_df, "contaminated") == [False] * len(BENCHMARK_ITEMS)


def test_contamination_matches_reference_on_sample_data(spark, sample_dir):
    docs = query_duckdb(sample_dir, "FROM documents ORDER BY doc_id")
    items = [
        set(shingles(row["text"])) for row in query_duckdb(sample_dir, "FROM benchmark")
    ]
    doc_shingle_sets = (set(shingles(doc["text"])) for doc in docs)
    expected = [
        any(len(item & doc_shingles) >= 0.8 * len(item) for item in items)
        for doc_shingles in doc_shingle_sets
    ]
    assert (
        by_id(jobs.benchmark_contamination(spark, sample_dir), "contaminated")
        == expected
    )
    assert any(expected)

"""Tests for fill-in-the-middle (FIM), using a regex-based reference and exact round trips."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftline.llm import infilling, jobs, jobs_sql, swar
from liftline.llm.batches import get_string_buffers
from liftline.llm.infilling import (
    UNIT_MARKERS,
    InfillingConfig,
    restore_text,
    with_infilling,
)
from liftline.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, generate_text
from tests.support import assert_matches_sql

UNIT_PATTERNS = {
    "word": "[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "character": "(?s).",
    "line": "[^\n]*\n|.+",
}

# Includes code points adjacent to whitespace, and characters with a byte one bit off whitespace.
EDGE_CASE_CHARS = "a\0\x08\t\n\r\x0e\x1f !\x7f\x89\x8a\xa0é汉😀"


def reference_infill(doc_id, text, config):
    text, hash_key = text or "", f"{config.seed}:{'' if doc_id is None else doc_id}"
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(hash_key.encode())
    draws = [int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in config.sentinels.values())
    if not text or has_sentinel or draws[2] % 100 >= config.fim_pct:
        return len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "psm"
    context = [config.prefix + prefix, config.suffix + suffix]
    if draws[3] % 100 < config.spm_pct:
        form, context = "spm", context[::-1]
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, config.middle, middle]),
        text,
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(EDGE_CASE_CHARS, max_size=20), min_size=1, max_size=5),
    st.sampled_from([*UNIT_MARKERS]),
)
def test_rank_and_select_at_every_byte_offset(texts, unit):
    data, bounds = get_string_buffers(pa.array(["not in the slice", *texts])[1:])
    unit_index = swar.UnitIndex(swar.to_uint64_words(data), bounds, UNIT_MARKERS[unit])
    segments = (
        segment for text in texts for segment in re.findall(UNIT_PATTERNS[unit], text)
    )
    ends = list(accumulate(len(segment.encode()) for segment in segments))
    assert unit_index.select(np.arange(1, len(ends) + 1)).tolist() == ends
    offsets = np.arange(len(data) + 1)
    assert unit_index.rank(offsets).tolist() == [
        sum(end <= offset for end in ends) for offset in offsets
    ]


@pytest.mark.parametrize(
    "wanted",
    [
        InfillingConfig(),
        InfillingConfig(100, 50),
        InfillingConfig(100, 0, "character", seed=-1),
        InfillingConfig(90, 100, "line", "<|fim_prefix|>", "«it's»", "\\{m}"),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, monkeypatch, wanted):
    monkeypatch.setattr(infilling, "SLICE_BYTES", 300)
    rng = random.Random(0)
    fragments = [*EDGE_CASE_CHARS, "<", "P>", "<S", "M>", ">"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS * 4,
        "a <M> b",
        generate_text(100_000, "long"),
        "x" * 100_000,
    ]
    rows = [
        *enumerate(texts, -5),
        *[(None, "no id at all"), (7, "an id that ties")] * 2,
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    columns = [
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "fim_text",
        restore_text(wanted),
    ]
    actual = with_infilling(docs_df, wanted).select(*columns).collect()
    assert actual == [reference_infill(*row, wanted) for row in rows]


@pytest.mark.parametrize(
    "wrong",
    [
        {"fim_pct": 101},
        {"unit": "page"},
        {"prefix": ""},
        {"suffix": "<M>"},
        {"middle": "||"},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)


def test_infilled_documents_on_sample_data(spark, sample_dir):
    fim_df = jobs.infilled_documents(spark, sample_dir)
    assert get_executed_plan(fim_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(fim_df)
    assert_matches_sql(fim_df, sample_dir, jobs_sql.INFILLED_DOCUMENTS)

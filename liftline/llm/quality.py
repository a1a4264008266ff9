"""Document quality filtering as a short-circuit rule cascade, using only built-in Spark functions.

Each rule is profiled on a sample for cost and rejection rate. Rules are then ordered greedily: each
step picks the highest rejection rate per unit cost among the documents not yet rejected. The
cascade is a single CASE expression, so evaluation stops at the first rule that rejects a document.
Rule order affects only performance: the same documents are kept regardless of the sample.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from liftline.functions.expressions import (
    with_columns,
    let,
    named_columns,
    named_struct,
    text_literal,
)
from liftline.llm.frames import WORD_PATTERN, with_struct_fields
from liftline.runtime import collect_bounded
from liftline.schema import require_columns

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 8

# Rejection condition for each rule. Placeholders refer to the metrics in _metric_expressions.
RULES = {
    "too_short": "{n_words} < 20",
    "repeated_passages": "100 * {n_repeat_words} > 30 * {n_words}",
    "repeated_lines": "{n_dup_lines} > greatest(0.3 * {n_lines}, 2)",
    "stutter": "{n_stutters} > 0.3 * {n_words}",
    "odd_word_length": "try_divide({word_chars}, {n_words}) NOT BETWEEN 2 AND 12",
    "symbols": "10 * {n_symbols} > {n_words}",
    "shouting": "{n_capitals} > 0.4 * {word_chars}",
    "few_letters": "{n_non_letters} > 0.4 * {word_chars}",
    "bullet_list": "{n_bullet_lines} > greatest(0.9 * {n_lines}, 2)",
    "cut_off_lines": "{n_ellipsis_lines} > greatest(0.3 * {n_lines}, 2)",
}

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_TEXT_EXPR = "coalesce(text, '')"
_WORDS_EXPR = f"regexp_extract_all({_TEXT_EXPR}, r'{WORD_PATTERN}', 0)"
_NANO_TIME_EXPR = "bigint(reflect('java.lang.System', 'nanoTime'))"


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its ``cost`` in nanoseconds per sampled document.

    ``rejection`` is the rule's rejection rate among the sampled documents that reached it.
    """

    name: str
    condition: str
    cost: float
    rejection: float


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns computed over the full text, all 0 for null or empty text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by 8-grams that occur more than once.
    """
    require_columns(docs, ["text"], "the documents")
    metrics = _metric_expressions("words")
    stats_struct = named_struct(**{name: metrics[name] for name in STATISTIC_COLUMNS})
    return with_struct_fields(docs, expr(let("words", _WORDS_EXPR, stats_struct)))


def condition(rule: str, measured: Collection[str] = ()) -> str:
    """Render a rule template as a SQL predicate.

    Metrics in ``measured`` are read from existing columns; the rest are computed from the text.
    """
    return rule.format(
        **_metric_expressions(_WORDS_EXPR) | {name: name for name in measured}
    )


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    measured: Collection[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order rules by rejection rate per unit cost, profiled on about ``sample_rows`` documents.

    Ties are broken by lower cost, then by input order, so an empty table preserves the rule order.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    conditions = {name: condition(rule, measured) for name, rule in rules.items()}
    outcomes = _profile_rules(docs, list(conditions.values()), sample_rows)
    n_sampled = max(sum(outcome.n for outcome in outcomes), 1)
    costs = {
        i: sum(outcome.nanos[i] for outcome in outcomes) / n_sampled
        for i in range(len(rules))
    }
    steps = []
    while costs:
        n_remaining = max(sum(outcome.n for outcome in outcomes), 1)
        rates = {
            i: sum(o.n for o in outcomes if o.rejects[i]) / n_remaining for i in costs
        }
        best = max(costs, key=lambda i: (rates[i] / max(costs[i], 1), -costs[i]))
        steps.append(
            CascadeStep(*list(conditions.items())[best], costs.pop(best), rates[best])
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return steps


def with_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule that rejects the document (null if none).

    By default, the cascade is planned on ``docs`` from the standard rules. Texts are evaluated in
    full, with no length limit. Null or empty text is rejected as too short, and a rule that
    evaluates to null does not reject. Rows are evaluated independently, so duplicate rows get the
    same result and nulls in other columns have no effect.
    """
    steps = plan_cascade(docs) if cascade is None else cascade
    cases = " ".join(
        f"WHEN {step.condition} THEN {text_literal(step.name)}" for step in steps
    )
    rejected_by_expr = f"CASE {cases} END" if steps else "CAST(NULL AS STRING)"
    # The generator blocks predicate pushdown, so filtering on the result cannot rerun the cascade.
    evaluated_df = with_columns(
        docs, rejected_by=f"explode_outer(array({rejected_by_expr}))"
    )
    return with_columns(evaluated_df, kept="rejected_by IS NULL")


def _profile_rules(
    docs: DataFrame, conditions: Sequence[str], sample_rows: int
) -> list:
    """Evaluate and time each rule on a sample, returning one row per combination of results.

    Each row has the ``rejects`` flags, the document count ``n`` and each rule's total ``nanos``.
    """
    is_sampled = (
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < sample_rows
    )
    timed_exprs = [
        f"bigint(({predicate}) IS TRUE), {_NANO_TIME_EXPR}" for predicate in conditions
    ]
    # Inside a lambda, the rules run in order and share no subexpressions, as in a real cascade.
    trace = let(
        "started", _NANO_TIME_EXPR, f"array({', '.join(['started', *timed_exprs])})"
    )
    rule_indices = range(len(conditions))
    rejects = ", ".join(f"trace[{2 * i + 1}] = 1" for i in rule_indices)
    nanos = ", ".join(f"sum(trace[{2 * i + 2}] - trace[{2 * i}])" for i in rule_indices)
    outcomes_df = (
        docs.filter(is_sampled)
        .select(*named_columns(trace=trace))
        .groupBy(*named_columns(rejects=f"array({rejects})"))
        .agg(*named_columns(n="count(*)", nanos=f"array({nanos})"))
    )
    return collect_bounded(
        outcomes_df, "combinations of verdicts", 2 * sample_rows + 100
    )


def _metric_expressions(words_expr: str) -> dict[str, str]:
    """Return the SQL for each metric a rule can reference, given the SQL for the word array."""

    def count_matches(pattern: str) -> str:
        return f"regexp_count({_TEXT_EXPR}, r'{pattern}')"

    def length_without(pattern: str) -> str:
        return f"length(regexp_replace({_TEXT_EXPR}, r'{pattern}', ''))"

    lines_expr = (
        rf"filter(split({_TEXT_EXPR}, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    )

    def count_matching_lines(pattern: str) -> str:
        return f"size(filter({lines_expr}, line -> line RLIKE r'{pattern}'))"

    metrics = {
        "n_words": f"size({words_expr})",
        "word_chars": f"length(array_join({words_expr}, ''))",
        "n_symbols": length_without("[^#*$%&|<>]+"),
        "n_capitals": length_without(r"\P{Lu}+"),
        "n_non_letters": length_without(r"[\p{L}\s\p{M}]+"),
        "n_stutters": count_matches(r"(?:\A|\s)(\S++)(?=\s++\1(?!\S))"),
        "n_lines": f"size({lines_expr})",
        "n_dup_lines": let(
            "lines", lines_expr, "size(lines) - size(array_distinct(lines))"
        ),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*\u2022\u25CF]"),
        "n_ellipsis_lines": count_matches(r"(\.\.\.|\u2026)[ \t\r]*+(\n|\z)"),
        "n_repeat_words": let("ws", words_expr, _count_repeated_words("ws")),
    }
    return {name: f"bigint({sql})" for name, sql in metrics.items()}


def _count_repeated_words(words_expr: str) -> str:
    """Return SQL that counts the words covered by duplicate ``REPEAT_WINDOW``-word windows.

    Most texts take a fast path because all their window hashes are distinct. Otherwise, sorting
    makes duplicate windows adjacent, and each one contributes its words up to the start of the
    next duplicate window in the text, so overlaps are counted once.
    """
    starts = f"sequence(1, size({words_expr}) - {REPEAT_WINDOW - 1})"
    window = f"slice({words_expr}, at, {REPEAT_WINDOW})"
    n_hashes = f"size(array_distinct(transform({starts}, at -> xxhash64({window}))))"
    window_struct = named_struct(passage=f"concat_ws(' ', {window})", start="at")
    is_duplicate = (
        "e.passage IN (get(sorted, i - 1).passage, get(sorted, i + 1).passage)"
    )
    duplicate_starts = let(
        "sorted",
        f"sort_array(transform({starts}, at -> {window_struct}))",
        f"sort_array(filter(sorted, (e, i) -> {is_duplicate}).start)",
    )
    widths = (
        f"transform(found, (at, i) -> least(get(found, i + 1) - at, {REPEAT_WINDOW}))"
    )
    n_covered = let(
        "found",
        duplicate_starts,
        f"aggregate({widths}, 0, (sum, width) -> sum + width)",
    )
    n_windows = f"size({words_expr}) - {REPEAT_WINDOW - 1}"
    return f"IF({n_windows} < 2 OR {n_hashes} = {n_windows}, 0, {n_covered})"

"""Render Markdown reports from text and small summary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from liftline.runtime import CollectLimit, collect_bounded, map_parallel

MAX_REPORT_ROWS = CollectLimit("spark.liftline.maxReportRows", 10_000)

Section = DataFrame | str


def render_report(
    spark: SparkSession, title: str, sections: Mapping[str, Section]
) -> str:
    """Compute the sections in parallel and render each under its heading."""
    bodies = map_parallel(spark, _render_section, sections.values())
    parts = [f"## {heading}\n\n{body}" for heading, body in zip(sections, bodies)]
    return "\n\n".join([f"# {title}", *parts]) + "\n"


def render_table(header: Sequence[str], rows: Iterable[Iterable[object]]) -> str:
    """Render rows as a Markdown table."""
    return "\n".join(_render_row(row) for row in [header, ["---"] * len(header), *rows])


def _render_section(section: Section) -> str:
    if isinstance(section, str):
        return section
    rows = collect_bounded(section, "rows in a report table", MAX_REPORT_ROWS)
    return render_table(section.columns, rows)


def _render_row(values: Iterable[object]) -> str:
    return "| " + " | ".join(_render_cell(value) for value in values) + " |"


def _render_cell(value: object) -> str:
    if value is None:
        return "*null*"
    text = f"{value:.12g}" if isinstance(value, float) else str(value)
    return "<br>".join(text.replace("|", "\\|").splitlines())

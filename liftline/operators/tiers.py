"""Lifetime value (LTV) and segmentation of members into four tiers by LTV quartile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count_if, explode, expr, lit

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    aggregate_per_value,
    string_at,
    named_struct,
)
from liftline.functions.numbers import ceil_div, double_literal, exact_sum
from liftline.operators.members import join_members
from liftline.operators.ranking import (
    make_quantile_segments,
    exact_quantile_expr,
    rank_by_value,
    lower_quantile_expr,
)
from liftline.operators.totals import build_lifetime_features

TIER_LABELS = ("Low", "Medium-low", "Medium-high", "High")
UNKNOWN_TIER = "Unknown"
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

LIFETIME_VALUE = "round(coalesce(total_revenue_full, 0D), 2)"

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class TierThresholds:
    """Inclusive upper bounds of the three lower tiers, all ``None`` if there are no members."""

    q25: float | None
    q50: float | None
    q75: float | None
    labels: tuple[str, ...] = TIER_LABELS

    def classify(self, value: str = "ltv_proxy") -> Column:
        """Return the tier label for a value column, or null for a null value."""
        q25, q50, q75 = map(double_literal, (self.q25, self.q50, self.q75))
        tier_number = (
            f"CASE WHEN {value} <= {q25} THEN 1 WHEN {value} <= {q50} THEN 2"
            f" WHEN {value} <= {q75} THEN 3 WHEN {value} > {q75} THEN 4 END"
        )
        return _tier_label_column(tier_number, self.labels)

    def to_dict(self) -> dict[str, Any]:
        """Serialize to the dict stored in a thresholds file."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TierThresholds:
        """Deserialize from the dict stored in a thresholds file."""
        return cls(data["q25"], data["q50"], data["q75"], tuple(data["labels"]))


# Lifetime spend quartiles saved with the deployed forest models.
DEPLOYED_THRESHOLDS = TierThresholds(3146.66, 6111.35, 11101.9225)


class QuartileFit(NamedTuple):
    """Exact quartiles, and whether they define four non-empty tiers with distinct bin edges."""

    thresholds: TierThresholds
    separates: bool


def compute_lifetime_values(members: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each member's ``ltv_proxy``: total spend rounded to cents, or 0 if there is none."""
    spend = join_members(members.select("client_id"), build_lifetime_features(receipts))
    return spend.selectExpr("client_id", f"{LIFETIME_VALUE} AS ltv_proxy")


def fit_quartiles(customers: DataFrame) -> QuartileFit:
    """Compute the exact, interpolated quartiles of ``ltv_proxy``, sorting only nearby values."""
    values = customers.select("client_id", "ltv_proxy")
    ranked = rank_by_value(
        values, "ltv_proxy", segments=make_quantile_segments(QUARTILES.values())
    )
    edges = ranked.agg(
        *named_columns(
            **{
                name: exact_quantile_expr("ltv_proxy", "rank - 1", p)
                for name, p in QUARTILES.items()
            },
            lowest="min(ltv_proxy)",
            highest="max(ltv_proxy)",
            last_within_q50=lower_quantile_expr("ltv_proxy", "rank - 1", 0.5),
            last_within_q75=lower_quantile_expr("ltv_proxy", "rank - 1", 0.75),
        )
    ).first()
    # All five bin edges are distinct and no tier is empty if each tier's max exceeds its lower edge.
    has_valid_tiers = (
        edges.lowest is not None
        and edges.lowest < edges.q25 < edges.last_within_q50
        and edges.q50 < edges.last_within_q75
        and edges.q75 < edges.highest
    )
    return QuartileFit(TierThresholds(edges.q25, edges.q50, edges.q75), has_valid_tiers)


def with_tiers(customers: DataFrame, labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """Add ``ltv_cluster`` by ``ltv_proxy`` quartile, falling back to rank if too many values tie.

    ``used_fallback`` indicates which method was used. ``customers`` is scanned several times.
    """
    quartiles, has_valid_tiers = fit_quartiles(customers)
    if has_valid_tiers:
        thresholds = TierThresholds(
            quartiles.q25, quartiles.q50, quartiles.q75, tuple(labels)
        )
        tiered = customers.withColumn("ltv_cluster", thresholds.classify())
    else:
        tiered = with_rank_tiers(customers, labels).drop("value_rank")
    return tiered.withColumn("used_fallback", lit(not has_valid_tiers))


def with_rank_tiers(
    customers: DataFrame, labels: Sequence[str] = TIER_LABELS
) -> DataFrame:
    """Add ``value_rank`` and bucket it into four tiers whose sizes differ by at most one."""
    ranked = rank_by_value(customers, "ltv_proxy", rank="value_rank")
    tier = _tier_label_column(ceil_div("4 * value_rank", "n_ranked"), labels)
    return ranked.withColumn("ltv_cluster", tier).drop("n_ranked")


def join_tiers(df: DataFrame, tiered: DataFrame) -> DataFrame:
    """Join each customer's ``ltv_cluster`` onto ``df``, defaulting to ``Unknown`` for non-members."""
    joined = join_members(df, tiered.select("client_id", "ltv_cluster"))
    return with_columns(joined, ltv_cluster=f"coalesce(ltv_cluster, '{UNKNOWN_TIER}')")


def summarize_tiers(tiered: DataFrame) -> DataFrame:
    """Compute the size, value range and total spend of all four tiers, including empty ones."""
    tiers_expr = aggregate_per_value(
        "ltv_cluster",
        TIER_LABELS,
        n="count_if({rows})",
        min_ltv="min(ltv_proxy) FILTER (WHERE {rows})",
        max_ltv="max(ltv_proxy) FILTER (WHERE {rows})",
        total_ltv=exact_sum("ltv_proxy", "{rows}"),
    )
    tier_number = array_position(lit(list(TIER_LABELS)), col("ltv_cluster")).cast("int")
    return tiered.selectExpr(tiers_expr).select(
        "ltv_cluster",
        tier_number.alias("tier_number"),
        "n",
        "min_ltv",
        "max_ltv",
        "total_ltv",
    )


def count_threshold_groups(
    customers: DataFrame, thresholds: TierThresholds
) -> DataFrame:
    """Return one row with the thresholds and the customer count of each resulting tier."""
    count_cols = ("n_low", "n_medium_low", "n_medium_high", "n_high")
    return customers.select(thresholds.classify().alias("tier")).agg(
        *named_columns(
            **{name: double_literal(getattr(thresholds, name)) for name in QUARTILES}
        ),
        *(
            count_if(col("tier") == label).alias(name)
            for name, label in zip(count_cols, thresholds.labels)
        ),
    )


def compute_threshold_drift(
    tiered: DataFrame, stored_thresholds: TierThresholds
) -> DataFrame:
    """Count the members in all sixteen combinations of stored and newly fitted tier."""
    with_stored_tier = tiered.withColumn("stored_cluster", stored_thresholds.classify())
    counts = with_stored_tier.groupBy("stored_cluster", "ltv_cluster").agg(
        *named_columns(n="count(*)")
    )
    tier_pairs = (
        tiered.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(stored_thresholds.labels))).alias("stored_cluster"))
        .withColumn("ltv_cluster", explode(lit(list(TIER_LABELS))))
    )
    return tier_pairs.join(
        counts, ["stored_cluster", "ltv_cluster"], "left"
    ).selectExpr(
        "stored_cluster", "ltv_cluster AS fitted_cluster", "coalesce(n, 0) AS n"
    )


def estimate_quartiles(
    customers: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate the quartiles of ``ltv_proxy`` in one pass, using a mergeable quantile sketch."""
    percentiles = ", ".join(f"{p}D" for p in QUARTILES.values())
    estimates = customers.agg(
        *named_columns(
            n="count(*)",
            found=f"percentile_approx(ltv_proxy, array({percentiles}), {accuracy})",
        )
    )
    structs = [
        named_struct(
            quartile_pct=round(100 * p), n_members="n", threshold=f"found[{index}]"
        )
        for index, p in enumerate(QUARTILES.values())
    ]
    return estimates.selectExpr(explode_structs(structs))


def _tier_label_column(tier_number: str, labels: Sequence[str]) -> Column:
    return expr(string_at(labels, f"{tier_number} - 1"))

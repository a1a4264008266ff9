"""Response curves (partial dependence): a cohort's mean scores with one feature held fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    string_at,
    named_struct,
)
from liftline.functions.numbers import ceil_div, double_literal
from liftline.functions.uplift import IS_RECOMMENDED
from liftline.models.forests import ForestPair
from liftline.operators.ranking import compute_order_statistics
from liftline.runtime import collect_bounded, ensure_min_partitions

GRID_STEPS = 10


def compute_response_curves(
    forests: ForestPair, customers_df: DataFrame, steps: int = GRID_STEPS
) -> DataFrame:
    """Return mean scores per numeric feature and grid point.

    ``customers_df`` must be materialized and have no missing model inputs. Each feature's grid
    consists of evenly spaced quantiles, from its minimum to its maximum. Grid values are
    deduplicated before scoring, and scores are partially aggregated in the task that computes them.
    """
    feature_names = forests.encoding.numeric_inputs
    encoded_df = forests.encoding.transform(ensure_min_partitions(customers_df)).select(
        "features"
    )
    exploded_df = encoded_df.selectExpr(
        f"posexplode(slice(features, 1, {len(feature_names)})) AS (place, value)"
    )
    ranks = {
        k: f"greatest({ceil_div(f'n_population * {k}', steps)}, 1)"
        for k in range(steps + 1)
    }
    grid_df = compute_order_statistics(exploded_df, "value", ["place"], ranks)

    grid_points = {
        (row.place, row.value) for row in collect_bounded(grid_df, "grid points")
    }
    # Empty input produces an empty grid, so fall back to a dummy point to preserve the schema.
    structs = [
        named_struct(place=idx, value=double_literal(x))
        for idx, x in sorted(grid_points or {(0, 0)})
    ]
    prefix = "slice(features, 1, place)"
    suffix = "slice(features, place + 2, size(features))"
    variants_df = encoded_df.selectExpr("features", explode_structs(structs))
    features_expr = f"concat({prefix}, array(value), {suffix})"
    scored_df = forests.score_encoded(with_columns(variants_df, features=features_expr))
    means_df = scored_df.groupBy("place", "value").agg(
        *named_columns(
            n_customers="count(*)",
            mean_p_treatment="avg(p_treatment)",
            mean_p_control="avg(p_control)",
            mean_uplift="avg(uplift_score)",
            n_included=f"count_if({IS_RECOMMENDED})",
        )
    )
    grid_cols = named_columns(
        feature=string_at(feature_names, "place"),
        grid_point="point",
        feature_value="value",
    )
    return means_df.join(grid_df, ["place", "value"]).select(
        *grid_cols, *means_df.columns[2:]
    )

"""Point-in-time recency, frequency and monetary (RFM) features, with next-period labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns
from liftline.functions.numbers import exact_sum
from liftline.functions.times import elapsed_days, timestamp_literal
from liftline.operators.receipts import drop_null_client_ids

# Lookback windows, in days before each origin, for the recent receipt counts.
RECENT_DAYS = (7, 14, 28, 56)


def build_rfm_features(
    members: DataFrame,
    receipts: DataFrame,
    end: datetime | None,
    horizon: int,
    n_origins: int,
) -> DataFrame:
    """Build one row per member and ``origin``, where origin k is k horizons before ``end``.

    ``n_receipts``, the ``n_last_...`` counts, ``spend`` and the days since the first and last
    receipt cover timestamped receipts up to and including the origin. ``next_spend`` and
    ``returned`` cover the ``horizon`` days after it. Sums ignore nulls and include refunds. Without
    receipts, counts and sums are 0 and the day columns are null. All origins share one aggregation,
    so a skewed ``client_id`` is partially aggregated before the shuffle.
    """
    explode_origins = f"explode(sequence(0, {n_origins - 1})) AS origin"
    dated_receipts = drop_null_client_ids(receipts).filter(
        "transaction_datetime IS NOT NULL"
    )
    days_ago = elapsed_days("transaction_datetime", timestamp_literal(end))
    exploded = dated_receipts.selectExpr(
        "client_id", "purchase_sum", f"{days_ago} AS days_ago", explode_origins
    )
    with_age = with_columns(exploded, age=f"days_ago - origin * {horizon}").filter(
        f"age >= {-horizon}"
    )
    total_exprs = {
        "n_receipts": "count_if(age >= 0)",
        **{
            f"n_last_{days}": f"count_if(age >= 0 AND age < {days})"
            for days in RECENT_DAYS
        },
        "spend": exact_sum("purchase_sum", "age >= 0"),
        "next_spend": f"round({exact_sum('purchase_sum', 'age < 0')}, 2)",
    }
    per_origin = with_age.groupBy("client_id", "origin").agg(
        *named_columns(
            **total_exprs,
            days_since_first="max(age) FILTER (WHERE age >= 0)",
            days_since_last="min(age) FILTER (WHERE age >= 0)",
            returned="bool_or(age < 0)",
        )
    )
    spine = members.selectExpr("client_id", explode_origins)
    joined = spine.join(per_origin, ["client_id", "origin"], "left")
    return joined.fillna({**dict.fromkeys(total_exprs, 0), "returned": False})

"""Test the customer value forecast: actuals against SQL, holdout accuracy and data leakage."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from liftline.functions.expressions import with_columns
from liftline.functions.times import timestamp_literal
from liftline.operators.habits import build_rfm_features
from liftline.operators.receipts import compute_leakage_cutoff
from liftline.plans import forecast, outputs
from liftline.plans.forecast_sql import WITHHELD_SPEND
from liftline.runtime import create_local_df
from liftline.sources.tables import read_tables
from tests.support import assert_matches_sql, assert_same_rows

PREDICTION_COLUMNS = [
    "backtest_spend",
    "backtest_p_return",
    "forecast_spend",
    "forecast_p_return",
]


def test_history_includes_receipts_at_forecast_origin_but_not_after(spark):
    end = datetime(2024, 3, 24, 2, 30)
    one_microsecond = timedelta(microseconds=1)
    origin = end - timedelta(days=14)
    purchases = [
        (origin - timedelta(days=7), 1.0),
        (origin, 2.0),
        (origin + one_microsecond, 4.0),
        (None, 8.0),
    ]
    receipts = create_local_df(
        spark,
        [("a", *purchase) for purchase in [*purchases, (end, -0.5), (end, None)]],
        "client_id string, transaction_datetime timestamp_ntz, purchase_sum double",
    )
    members = create_local_df(spark, ["a", "b"], "client_id string")
    rfm_df = build_rfm_features(members, receipts, end, 14, 2).where("origin = 1")
    columns = (
        "n_receipts n_last_7 spend days_since_first days_since_last next_spend returned"
    )
    rows = rfm_df.orderBy("client_id").select(columns.split()).collect()
    assert rows == [(2, 1, 3, 7, 0, 3.5, True), (0, 0, 0, None, None, 0, False)]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_member_gets_valid_predictions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = forecast.customer_value_forecast(spark, data_dir)
    assert_matches_sql(result.drop(*PREDICTION_COLUMNS), data_dir, WITHHELD_SPEND)
    predicted = np.array(result.select(PREDICTION_COLUMNS).collect(), float).reshape(
        -1, 4
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (predicted[:, 1::2] <= 1).all()


def test_backtest_accuracy_on_holdout_period(spark, large_dir, out):
    result = forecast.customer_value_forecast(spark, large_dir, out.root)
    assert_matches_sql(result.drop(*PREDICTION_COLUMNS), large_dir, WITHHELD_SPEND)
    pdf = out.read_table(outputs.VALUE_FORECAST).where("n_receipts <= 100").toPandas()
    n_returned = pdf.returned.sum()
    ranks = pdf.backtest_p_return.rank()
    auc = (ranks[pdf.returned].mean() - (n_returned + 1) / 2) / (len(pdf) - n_returned)
    mse = ((pdf.backtest_spend - pdf.actual_spend) ** 2).mean()
    assert 0.67 < auc < 0.8 and mse < 0.92 * pdf.actual_spend.var(ddof=0)
    for metric, actual in (("spend", pdf.actual_spend), ("p_return", pdf.returned)):
        backtest_pred = pdf[f"backtest_{metric}"]
        forecast_pred = pdf[f"forecast_{metric}"]
        assert [backtest_pred.mean(), forecast_pred.mean()] == pytest.approx(
            [actual.mean()] * 2, rel=0.2
        )
        assert 0.5 < backtest_pred.corr(forecast_pred) < 0.999
    most_active = result.orderBy("n_receipts", ascending=False).first()
    assert 0.5 < most_active.backtest_spend / most_active.actual_spend < 2
    report = Path(out.path(outputs.FORECAST_REPORT)).read_text(encoding="utf-8")
    assert f"| personal | {auc:.12g}"[:-3] in report and f"{mse:.12g}"[:-3] in report


def test_backtest_has_no_leakage_from_holdout_period(spark, sample_dir):
    members, purchases = read_tables(spark, sample_dir, "loyalty_members", "purchases")
    is_after_cutoff = (
        f"transaction_datetime > {timestamp_literal(compute_leakage_cutoff(purchases))}"
    )
    masked_purchases = with_columns(
        purchases, client_id=f"IF({is_after_cutoff}, NULL, client_id)"
    )
    baseline, masked = (
        forecast.forecast_members(members, df).collect()
        for df in (purchases, masked_purchases)
    )
    assert_same_rows(
        [(row[0], *row[4:6]) for row in baseline],
        [(row[0], *row[4:6]) for row in masked],
    )
    assert sum(row.forecast_spend for row in masked) < 0.8 * sum(
        row.forecast_spend for row in baseline
    )

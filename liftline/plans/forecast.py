"""Customer value forecasting, a forward-looking complement to historical lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.functions.expressions import with_columns, named_columns
from liftline.models.forecast import ValueForecaster
from liftline.operators.habits import build_rfm_features
from liftline.operators.metrics import compute_arm_auc
from liftline.operators.receipts import (
    LEAKAGE_DAYS,
    dedup_receipts,
    compute_leakage_cutoff,
)
from liftline.plans import outputs
from liftline.runtime import map_parallel, materialize
from liftline.sources.tables import read_tables
from liftline.sources.workspace import Workspace

# Forecast origin of each run, as a number of horizons before the end of the history.
ORIGINS = {"backtest": 1, "forecast": 0}

# Number of horizons in a model's training window, which ends at its forecast origin.
TRAINING_HORIZONS = 2

# Cards with more receipts are probably shared. They are reported separately because their errors
# would dominate the metrics.
SHARED_CARD_RECEIPTS = 100


def customer_value_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each member's 14-day spend and return probability, backtested on the last 14 days.

    The backtest uses a separate model that sees no data after the cutoff.
    """
    out = Workspace.open(spark, out_dir)
    members, purchases = read_tables(spark, data_dir, "loyalty_members", "purchases")
    forecast = out.write_table(
        outputs.VALUE_FORECAST, forecast_members(members, purchases)
    )
    sections = {"Backtest on the withheld days": evaluate_backtest(forecast)}
    out.write_report(outputs.FORECAST_REPORT, "Customer value forecast", sections)
    return forecast


def forecast_members(
    members: DataFrame, purchases: DataFrame, horizon: int = LEAKAGE_DAYS
) -> DataFrame:
    """Backtest the last ``horizon`` days against actuals and forecast the next, per member."""
    history_end = compute_leakage_cutoff(purchases, days=0)
    n_origins = len(ORIGINS) + TRAINING_HORIZONS
    receipts = dedup_receipts(purchases)
    rfm_df = materialize(
        build_rfm_features(members, receipts, history_end, horizon, n_origins)
    )

    def fit_predict(name: str) -> DataFrame:
        origin = ORIGINS[name]
        train_df = rfm_df.filter(
            f"origin BETWEEN {origin + 1} AND {origin + TRAINING_HORIZONS}"
        )
        predictions = (
            ValueForecaster(horizon)
            .fit(train_df)
            .transform(rfm_df.filter(f"origin = {origin}"))
        )
        renames = {"expected_spend": f"{name}_spend", "p_return": f"{name}_p_return"}
        return predictions.withColumnsRenamed(renames).alias(name)

    backtest, forecast = map_parallel(members.sparkSession, fit_predict, ORIGINS)
    return backtest.join(forecast, "client_id").selectExpr(
        "client_id",
        "forecast.n_receipts",
        "backtest.next_spend AS actual_spend",
        "backtest.returned",
        *(f"{name}_{suffix}" for name in ORIGINS for suffix in ("spend", "p_return")),
    )


def evaluate_backtest(forecast: DataFrame) -> DataFrame:
    """Compute backtest AUC and spend error metrics separately for personal and shared cards."""
    card_type = f"IF(n_receipts <= {SHARED_CARD_RECEIPTS}, 'personal', 'shared')"
    df = with_columns(forecast, cards=card_type, error="backtest_spend - actual_spend")
    error_metrics = df.groupBy("cards").agg(
        *named_columns(
            n_members="count(*)",
            share_returned="avg(int(returned))",
            mean_p_return="avg(backtest_p_return)",
            mean_actual_spend="avg(actual_spend)",
            mean_predicted_spend="avg(backtest_spend)",
            mean_absolute_error="avg(abs(error))",
            mean_squared_error="avg(error * error)",
            error_over_variance="try_divide(avg(error * error), var_pop(actual_spend))",
        )
    )
    single_arm_cols = {
        "treatment_flg": "1",
        "p_treatment": "backtest_p_return",
        "p_control": "NULL",
    }
    aucs = compute_arm_auc(
        with_columns(df, target="int(returned)", **single_arm_cols), ["cards"]
    )
    return (
        aucs.selectExpr("cards", "auc_treatment AS auc")
        .join(error_metrics, "cards")
        .orderBy("cards")
    )

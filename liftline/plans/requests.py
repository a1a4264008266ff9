"""Jobs that parse, validate and score a table of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.functions.expressions import with_columns
from liftline.models.encoding import with_first_invalid_column
from liftline.operators import requests
from liftline.operators.drift import compute_input_drift
from liftline.plans import inputs, outputs
from liftline.runtime import materialize, ensure_min_partitions
from liftline.schema import MODEL_INPUTS
from liftline.sources.tables import read_table
from liftline.sources.workspace import Workspace


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON and form requests into the 19 typed model inputs, defaulting optional fields."""
    parsed = requests.parse_requests(_read_raw_requests(spark, data_dir))
    return parsed.selectExpr("request_id", "readable", *MODEL_INPUTS)


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each request's validation errors and write the requests partitioned by status."""
    result_cols = ("request_id", "is_valid", "bad_fields", "error")
    validated = requests.validate_requests(_read_raw_requests(spark, data_dir))
    status_df = validated.selectExpr(
        *result_cols, *MODEL_INPUTS, "IF(is_valid, 'valid', 'rejected') status"
    )
    out = Workspace.open(spark, out_dir)
    return out.write_table(outputs.REQUESTS, status_df, partition_by=["status"]).select(
        *result_cols
    )


def request_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by field, reason and channel to help fix faulty callers."""
    return requests.count_validation_errors(_read_raw_requests(spark, data_dir))


def score_requests(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return scores, a recommendation, a value tier and five reasons for each valid request."""
    bundle = inputs.load_deployed_bundle(spark, data_dir, bundle_dir)
    return bundle.answer_requests(_read_raw_requests(spark, data_dir))


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of valid requests from the training data, per day and field."""
    labelled = with_first_invalid_column(inputs.load_labelled_inputs(spark, data_dir))
    baseline = materialize(
        labelled.filter("offending_column IS NULL").select(*MODEL_INPUTS)
    )
    valid_df = requests.validate_requests(_read_raw_requests(spark, data_dir)).filter(
        "is_valid"
    )
    return compute_input_drift(
        baseline,
        with_columns(valid_df, request_day="date(received_at)"),
        ["request_day"],
    )


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "scoring_requests"))

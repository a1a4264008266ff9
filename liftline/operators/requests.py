"""Parse raw JSON and form-encoded scoring requests into typed, validated model inputs.

Parsing and validation are projections of built-in expressions, so they need no shuffle, work on
both batch and streaming input, and never fail the job on a malformed request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftline.functions import payloads
from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    quoted,
    named_struct,
)
from liftline.functions.numbers import percentage
from liftline.schema import GENDERS, require_columns

# Batch inputs are sums and ratios, so rounding errors can push them slightly out of bounds.
BATCH_TOLERANCE = 1e-6

_IS_FORM = "channel <=> 'form'"


@dataclass(frozen=True)
class Field:
    """Specification of a request field: its type, inclusive bounds, and when it defaults to 0."""

    name: str
    dtype: str
    low: int | None = None
    high: int | None = None
    choices: tuple[str, ...] = ()
    optional: bool = False
    optional_in_forms: bool = False

    def is_allowed(self, tolerance: float = 0.0) -> str:
        """Return the SQL predicate that a typed, non-null value must satisfy."""
        if self.choices:
            return f"{self.name} IN {self.choices}"
        epsilon = f"{tolerance}D" if self.dtype == "double" else "0"
        lower_check = (
            "true" if self.low is None else f"{self.name} >= {self.low} - {epsilon}"
        )
        upper_check = (
            "true" if self.high is None else f"{self.name} <= {self.high} + {epsilon}"
        )
        return f"({lower_check} AND {upper_check})"

    def messages(self) -> dict[str, str]:
        """Return the field's validation error messages, keyed by failure reason."""
        type_descriptions = {
            "string": f"one of {', '.join(self.choices)}",
            "double": "a finite number",
        }
        range_description = (
            f"at least {self.low}"
            if self.high is None
            else f"from {self.low} to {self.high}"
        )
        return {
            "missing": "is required",
            "type": f"must be {type_descriptions.get(self.dtype, 'a whole number')}",
            "range": f"must be {range_description}",
        }


# The request schema, in model input order.
FIELDS = (
    Field("age", "bigint", low=14, high=120),
    Field("gender", "string", choices=GENDERS),
    Field("n_transactions_pre", "bigint", low=0),
    Field("total_revenue_pre", "double", low=0),
    Field("avg_basket_value_pre", "double", low=0),
    Field("total_regular_points_received_pre", "double", optional=True),
    Field("total_express_points_received_pre", "double", optional=True),
    Field("total_regular_points_spent_pre", "double", optional=True),
    Field("total_express_points_spent_pre", "double", optional=True),
    Field("n_product_lines", "bigint", low=0),
    Field("n_distinct_products", "bigint", low=0),
    Field("total_quantity", "double", low=0),
    Field("total_iss_sum", "double", low=0),
    Field("share_alcohol_lines", "double", low=0, high=1, optional=True),
    Field("share_own_trademark_lines", "double", low=0, high=1, optional=True),
    Field("tenure_days", "bigint", low=0),
    Field("recency_days_pre", "double", low=0),
    Field("has_redeemed", "int", low=0, high=1, optional_in_forms=True),
    Field("is_new_customer", "int", low=0, high=1, optional=True),
)


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse ``body``, replacing it with ``readable``, the typed fields, and a ``failures`` array.

    For duplicate keys, the last value is used. JSON nulls and empty form values are treated as
    missing, and missing optional fields default to 0. A value of the wrong type becomes null, never
    the default. Each failure has a ``field``, a ``reason`` (unreadable, missing, type or range) and
    a ``message``.
    """
    require_columns(requests_df, ["channel", "body"], "scoring_requests")
    passthrough_cols = [quoted(name) for name in requests_df.columns if name != "body"]
    numbers_expr = f"transform(_texts, text -> {payloads.parse_double('text')})"
    fields_struct = named_struct(
        readable="_texts IS NOT NULL", **{f.name: _typed_value_expr(f) for f in FIELDS}
    )
    # The lambda keeps codegen from compiling all fields into one method too large for the JIT.
    # The generator blocks predicate pushdown, so downstream filters cannot duplicate the parsing.
    generator_expr = (
        f"inline(transform(array({numbers_expr}), numbers -> {fields_struct}))"
    )
    typed_df = _with_raw_values(requests_df).selectExpr("*", generator_expr)
    unreadable_failure = _failure_expr(
        "body", "unreadable", "is not a readable request"
    )
    field_failures = f"array_compact(array({', '.join(map(_validation_expr, FIELDS))}))"
    return typed_df.selectExpr(
        *passthrough_cols,
        "readable",
        *(field.name for field in FIELDS),
        f"IF(readable, {field_failures}, array({unreadable_failure})) AS failures",
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse requests and summarize their failures as ``is_valid``, ``bad_fields`` and ``error``."""
    return with_columns(
        parse_requests(requests_df),
        is_valid="size(failures) = 0",
        bad_fields="failures.field",
        error="IF(size(failures) = 0, NULL, array_join(failures.message, '; '))",
    ).drop("failures")


def count_validation_errors(requests_df: DataFrame) -> DataFrame:
    """Count failed requests by channel, field and reason."""
    # Append a null sentinel to each request so the same pass also counts requests per channel.
    failures_df = parse_requests(requests_df).selectExpr(
        "channel", "inline(array_append(failures, get(failures, -1)))"
    )
    counts_df = failures_df.groupBy("channel", "field", "reason").agg(
        *named_columns(n_requests="count(*)")
    )
    channel_total = (
        "max(IF(field IS NULL, n_requests, NULL)) OVER (PARTITION BY channel)"
    )
    error_rates_df = with_columns(
        counts_df, pct_of_channel=percentage("n_requests", channel_total)
    )
    return error_rates_df.filter("field IS NOT NULL")


def check_input_ranges(inputs_df: DataFrame) -> DataFrame:
    """Per field, count the batch model input rows that are null or violate the request constraints."""
    stats_structs = [
        named_struct(
            field=f"'{field.name}'",
            n_members="count(*)",
            n_null=f"count_if({field.name} IS NULL)",
            n_out_of_range=f"count_if(NOT {field.is_allowed(BATCH_TOLERANCE)})",
        )
        for field in FIELDS
    ]
    return inputs_df.selectExpr(explode_structs(stats_structs))


def _with_raw_values(requests_df: DataFrame) -> DataFrame:
    """Add ``_texts``, an array of raw field values that is null if the body cannot be parsed."""
    field_names = [field.name for field in FIELDS]
    json_expr = (
        f"IF({_IS_FORM}, NULL, {payloads.parse_json_documents('body', field_names)})"
    )
    raw_values_expr = (
        f"CASE WHEN {_IS_FORM} AND {payloads.is_form_encoded('body')}"
        f" THEN {payloads.extract_form_values('body', field_names)}"
        f" WHEN {payloads.is_json_object('_json', 'body')}"
        f" THEN {payloads.extract_json_values('_json', 'body', field_names)} END"
    )
    return with_columns(
        with_columns(requests_df, _json=json_expr), _texts=raw_values_expr
    )


def _raw_value_expr(field: Field) -> str:
    return f"_texts[{FIELDS.index(field)}]"


def _typed_value_expr(field: Field) -> str:
    raw_value = _raw_value_expr(field)
    number = f"numbers[{FIELDS.index(field)}]"
    if field.choices:
        value = f"IF({raw_value} IN {field.choices}, {raw_value}, NULL)"
    elif field.dtype == "double":
        value = payloads.inf_to_null(number)
    else:
        value = (
            f"try_cast({payloads.to_exact_long(number, raw_value)} AS {field.dtype})"
        )
    if field.optional:
        value = f"IF({raw_value} IS NULL, 0, {value})"
    elif field.optional_in_forms:
        value = f"IF({raw_value} IS NULL AND {_IS_FORM}, 0, {value})"
    return f"IF(_texts IS NULL, NULL, {value})"


def _validation_expr(field: Field) -> str:
    """Build SQL that returns the field's failure struct, or null if the field is valid."""
    failures = {
        reason: _failure_expr(field.name, reason, message)
        for reason, message in field.messages().items()
    }
    return (
        f"CASE WHEN {field.name} IS NULL"
        f" THEN IF({_raw_value_expr(field)} IS NULL, {failures['missing']}, {failures['type']})"
        f" WHEN NOT {field.is_allowed()} THEN {failures['range']} END"
    )


def _failure_expr(field: str, reason: str, message: str) -> str:
    return named_struct(
        field=f"'{field}'", reason=f"'{reason}'", message=f"'{field}: {message}'"
    )

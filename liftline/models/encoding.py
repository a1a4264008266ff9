"""Feature ordering and encoding, and validation of labelled training rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, string_array
from liftline.functions.numbers import nan_to_null
from liftline.runtime import CollectLimit, collect_bounded
from liftline.schema import GENDERS, NUMERIC_INPUTS, require_columns

ENCODING_FILE = "feature_columns.json"
MAX_CATEGORIES = CollectLimit("spark.liftline.maxCategories", 10_000)


@dataclass(frozen=True)
class FeatureEncoding:
    """Encodes the numeric inputs as unscaled doubles, followed by a one-hot encoding of gender."""

    gender_categories: tuple[str, ...] = GENDERS
    numeric_inputs: tuple[str, ...] = NUMERIC_INPUTS

    @classmethod
    def fit(cls, cohort: DataFrame) -> FeatureEncoding:
        """Learn the cohort's distinct non-null genders, in code-point order."""
        genders = collect_bounded(
            count_gender_values(cohort), "genders", MAX_CATEGORIES
        )
        return cls(tuple(sorted(row.gender for row in genders)))

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The feature names, in vector order."""
        return (
            *self.numeric_inputs,
            *(f"gender_{name}" for name in self.gender_categories),
        )

    @property
    def _is_complete(self) -> str:
        return " AND ".join(
            f"{nan_to_null(name)} IS NOT NULL" for name in self.numeric_inputs
        )

    def complete_rows(self, inputs: DataFrame) -> DataFrame:
        """Filter to the rows that can be scored: those with no null or NaN numeric input."""
        # Avoid ``dropna``: the optimizer expands its single wide predicate exponentially over aliases.
        return inputs.filter(self._is_complete)

    def transform(self, inputs: DataFrame) -> DataFrame:
        """Add the ``features`` array, which is null if any numeric input is null or NaN.

        A null or unknown gender is encoded as all zeros.
        """
        require_columns(inputs, ["gender", *self.numeric_inputs], "the model inputs")
        numeric_exprs = [f"CAST({name} AS DOUBLE)" for name in self.numeric_inputs]
        # Slice the one-hot vector from a constant array so code size is independent of cardinality.
        n_categories = len(self.gender_categories)
        zeros = f"array_repeat(0D, {n_categories})"
        position = f"int(coalesce(array_position({string_array(self.gender_categories)}, gender), 0))"
        one_hot = f"slice(concat({zeros}, array(1D), {zeros}), {n_categories + 2} - {position}, {n_categories})"
        vector = f"concat(array({', '.join(numeric_exprs)}), {one_hot})"
        return with_columns(inputs, features=f"IF({self._is_complete}, {vector}, NULL)")

    def to_dict(self) -> dict[str, Any]:
        """Serialize the encoding to the dict stored in ``ENCODING_FILE``."""
        return {
            "feature_columns": self.feature_names,
            "gender_categories": self.gender_categories,
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> FeatureEncoding:
        """Deserialize an encoding from the dict stored in ``ENCODING_FILE``."""
        names = tuple(data["feature_columns"])
        categories = tuple(data["gender_categories"])
        encoding = cls(categories, names[: len(names) - len(categories)])
        if encoding.feature_names != names:
            raise ValueError(
                "feature_columns must end with one indicator per gender category"
            )
        return encoding


def count_gender_values(cohort: DataFrame) -> DataFrame:
    """Count the rows per non-null gender. Values are case- and whitespace-sensitive."""
    return (
        cohort.filter("gender IS NOT NULL")
        .groupBy("gender")
        .count()
        .toDF("gender", "n")
    )


def with_first_invalid_column(cohort: DataFrame) -> DataFrame:
    """Add ``offending_column``: the first column that makes a row invalid for training, or null.

    A customer who is not a member is reported as ``client_id``.
    """
    invalid_conditions = {
        "treatment_flg": "(treatment_flg IN (0, 1)) IS NOT TRUE",
        "target": "(target IN (0, 1)) IS NOT TRUE",
        "client_id": "is_new_customer IS NULL",
        **{name: f"{nan_to_null(name)} IS NULL" for name in NUMERIC_INPUTS},
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in invalid_conditions.items()
    )
    return with_columns(cohort, offending_column=f"CASE {cases} END")

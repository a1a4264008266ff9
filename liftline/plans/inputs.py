"""Loaders for the intermediate tables that jobs share, derived from one data directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from liftline.models.bundle import Bundle
from liftline.models.encoding import FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.operators import features, tiers, totals
from liftline.operators.combine import bloom_semi_join
from liftline.operators.members import join_members
from liftline.operators.metrics import with_uplift
from liftline.operators.receipts import dedup_receipts, compute_leakage_cutoff
from liftline.runtime import materialize, run_parallel
from liftline.schema import MODEL_INPUTS
from liftline.sources.tables import FEATURE_SOURCES, read_table, read_tables
from liftline.sources.workspace import Workspace


@dataclass
class ModelInputBuilder:
    """Builds only the model inputs a job needs from the raw tables and their cutoff.

    Inputs built for a subset of members match those computed from the full tables.
    """

    members: DataFrame
    purchases: DataFrame
    products: DataFrame
    cutoff: datetime | None

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> ModelInputBuilder:
        """Read the source tables in ``data_dir`` and compute the leakage cutoff."""
        members, purchases, products = read_tables(spark, data_dir, *FEATURE_SOURCES)
        return cls(members, purchases, products, compute_leakage_cutoff(purchases))

    def member_inputs(self) -> DataFrame:
        """Return every member's imputed model inputs and ``ltv_proxy``; cheap to reuse."""
        features_df = materialize(
            self._features(self.members, self.purchases, self.purchases)
        )
        return self._imputed(
            features_df, features.compute_recency_fill_value(features_df)
        )

    def cohort_inputs(self, cohort: DataFrame) -> DataFrame:
        """Return ``member_inputs`` for one cohort, filtering out other purchases at scan time."""
        members = self.members.join(cohort, "client_id", "semi")
        lines = self._lines_of(cohort)
        features_df, recency_fill = run_parallel(
            cohort.sparkSession,
            lambda: materialize(self._features(members, lines, lines)),
            lambda: self._filler,
        )
        return self._imputed(features_df, recency_fill)

    def tiered_inputs(self, cohort: DataFrame) -> DataFrame:
        """Join model inputs, lifetime value and tier to a cohort; non-members get nulls.

        Tiering needs all members' receipts, but the product mix is built only for the cohort.
        """
        features_df = materialize(
            self._features(self.members, self.purchases, self._lines_of(cohort))
        )
        imputed = self._imputed(
            features_df, features.compute_recency_fill_value(features_df)
        )
        return join_members(cohort, tiers.with_tiers(imputed))

    def card_inputs(self) -> DataFrame:
        """Return every member's inputs assuming no purchases; nulls match the actual inputs."""
        empty_df = self.purchases.limit(0)
        return self._imputed(
            self._features(self.members, empty_df, empty_df), self._filler
        )

    @cached_property
    def _filler(self) -> float | None:
        return features.compute_recency_fill_value_from_lines(
            self.members, self.purchases, self.cutoff
        )

    def _lines_of(self, cohort: DataFrame) -> DataFrame:
        return bloom_semi_join(self.purchases, cohort.select("client_id"))

    def _features(
        self, members: DataFrame, receipt_lines: DataFrame, product_mix_lines: DataFrame
    ) -> DataFrame:
        receipts = dedup_receipts(receipt_lines)
        customer_totals = totals.aggregate_customer_totals(
            receipts, product_mix_lines, self.products, self.cutoff
        )
        return features.select_scoring_features(
            features.build_features_from_totals(members, customer_totals, self.cutoff)
        )

    def _imputed(self, features_df: DataFrame, filler: float | None) -> DataFrame:
        imputed = features.impute_features(features_df, self.cutoff, filler)
        return imputed.selectExpr("client_id", *MODEL_INPUTS, "ltv_proxy")


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase lines and deduplicate them into receipts."""
    return dedup_receipts(read_table(spark, data_dir, "purchases"))


def load_member_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member's ``ltv_proxy``."""
    members, purchases = read_tables(spark, data_dir, "loyalty_members", "purchases")
    return tiers.compute_lifetime_values(members, dedup_receipts(purchases))


def load_member_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member's ``ltv_proxy`` and ``ltv_cluster``, refitting the tiers."""
    return tiers.with_tiers(materialize(load_member_values(spark, data_dir)))


def member_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member's imputed model inputs and ``ltv_proxy``; cheap to reuse."""
    return ModelInputBuilder.open(spark, data_dir).member_inputs()


def load_cohorts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the labelled and unlabelled cohorts, keyed as ``train`` and ``test``."""
    train, test = read_tables(spark, data_dir, "uplift_train", "uplift_test")
    return {"train": train, "test": test}


def load_labelled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the experiment's customers with their model inputs; non-members get nulls."""
    labels = read_table(spark, data_dir, "uplift_train")
    cohort_inputs = ModelInputBuilder.open(spark, data_dir).cohort_inputs(labels)
    return join_members(labels, features.select_model_inputs(cohort_inputs))


def unlabelled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers to score with inputs, lifetime value and tier; non-members get nulls."""
    return ModelInputBuilder.open(spark, data_dir).tiered_inputs(
        read_table(spark, data_dir, "uplift_test")
    )


def load_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged validation predictions of all models and add their uplift scores."""
    return with_uplift(read_table(spark, data_dir, "holdout_scores"))


def load_holdout_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct IDs of customers with a logged validation prediction."""
    return read_table(spark, data_dir, "holdout_scores").select("client_id").distinct()


def load_deployed_bundle(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> Bundle:
    """Load the bundle from ``bundle_dir`` if given, otherwise from the forests in ``data_dir``."""
    if bundle_dir is not None:
        return Bundle.load(Workspace.open(spark, bundle_dir))
    forests = ForestPair.from_table(
        read_table(spark, data_dir, "forest_trees"), FeatureEncoding()
    )
    return Bundle(forests, tiers.DEPLOYED_THRESHOLDS)


def load_forests_and_customers(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None,
    customers: Callable[[SparkSession, str], DataFrame],
) -> tuple[ForestPair, DataFrame]:
    """Load the forests and run the ``customers`` loader in parallel."""
    bundle, customers_df = run_parallel(
        spark,
        lambda: load_deployed_bundle(spark, data_dir, bundle_dir),
        lambda: customers(spark, data_dir),
    )
    return bundle.forests, customers_df

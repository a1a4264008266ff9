"""Run the campaign pipeline from raw tables to a ranked contact list, end to end or by stage."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftline.models.search import SEARCH_SECONDS
from liftline.operators.targeting import with_min_budget
from liftline.plans import outputs, scoring, targeting
from liftline.plans.stages import DEPLOYED_ALGO, STAGES, Setup
from liftline.runtime import create_local_df, materialize_lookup_table, map_parallel
from liftline.sources import files
from liftline.sources.tables import RAW_TABLES, get_table_path
from liftline.sources.versioned import VersionLog
from liftline.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# An end-to-end run explains only a sample of validation customers, so skip the full explanation.
CAMPAIGN_STAGES = tuple(name for name in STAGES if name != "explanation")
CORE_STAGES = (
    "customer_features",
    "modeling_dataset",
    "train_and_compare_models",
    "explanation",
    "budget_sweep",
    "contact_list",
)


def campaign_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seconds: float = SEARCH_SECONDS,
) -> DataFrame:
    """Run all batch stages and return the contact list. Reusing ``out_dir`` resumes a run.

    If a raw table or a setting has changed since that run, the pipeline restarts instead.
    """
    return CampaignRunner(
        data_dir, Workspace.open(spark, out_dir), search_seconds=seconds
    ).run()


def campaign_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    stage: str,
    seconds: float = SEARCH_SECONDS,
) -> DataFrame:
    """Run a single campaign stage using the upstream outputs stored in ``out_dir``."""
    runner = CampaignRunner(
        data_dir, Workspace.open(spark, out_dir), search_seconds=seconds
    )
    return create_local_df(
        spark, [(stage, runner.run_alone(stage))], "stage string, seconds double"
    )


def stages_from_stored_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the core stages as separate jobs and return the results for each labelled customer."""
    out = Workspace.open(spark, out_dir)
    for stage in CORE_STAGES:
        campaign_stage(spark, data_dir, out.root, stage)
    return read_campaign_results(out)


def read_campaign_results(out: Workspace) -> DataFrame:
    """Read each labelled customer's split and the best model's name from a workspace.

    Validation rows also include the best model's scores, the minimum budget that selects the
    customer, that budget's incremental gain, and the top features from the forest models.
    """
    predictions = out.read_table(outputs.VALIDATION_PREDICTIONS)
    score_cols = ["p_treatment", "p_control", "uplift_score"]
    sweep_df = out.read_csv(outputs.SWEEP_CSV, targeting.SWEEP_SCHEMA)
    gains_df = materialize_lookup_table(sweep_df).selectExpr(
        "budget_pct", "incremental_gain_uplift AS budget_gain"
    )
    min_budget_df = with_min_budget(predictions.select("client_id", *score_cols))
    validation_df = min_budget_df.join(gains_df, "budget_pct")
    labelled_df = out.read_table(outputs.SPLIT_DESIGN).drop("features")
    return (
        labelled_df.withColumn("algo", lit(predictions.first().algo))
        .join(validation_df, "client_id", "left")
        .join(out.read_table(outputs.VALIDATION_REASONS), "client_id", "left")
        .select(
            *labelled_df.columns,
            "algo",
            *score_cols,
            "budget_pct",
            "budget_gain",
            "top_features",
        )
    )


@dataclass(frozen=True)
class CampaignRunner(Setup):
    """Run stages and checkpoint progress along with the input fingerprints and settings used."""

    def run(self) -> DataFrame:
        """Resume from the first unfinished stage and return the exported contact list."""
        if DEPLOYED_ALGO not in (learner.family for learner in self.learners):
            raise ValueError(f"a campaign needs a {DEPLOYED_ALGO} learner")
        run_fingerprint = self._basis()
        checkpoint = self._progress.latest()
        if checkpoint and checkpoint["basis"] == run_fingerprint:
            finished = checkpoint["finished"]
            logger.info("finished already: %s", ", ".join(finished) or "nothing")
        else:
            # Reset the checkpoint before any output changes, so a stale run can never be resumed.
            finished = {}
            self._record(run_fingerprint, finished)
        for stage in CAMPAIGN_STAGES:
            if stage not in finished:
                finished[stage] = self._timed(stage)
                self._record(run_fingerprint, finished)
        return self.out.read_csv(outputs.CONTACT_CSV, scoring.CONTACT_SCHEMA)

    def run_alone(self, stage: str) -> float:
        """Run one stage and return its duration in seconds. Invalidates the ``run`` checkpoint."""
        self._record(None, {})
        return self._timed(stage)

    @property
    def _progress(self) -> VersionLog:
        return VersionLog(self.out.folder(outputs.PROGRESS))

    def _record(self, basis: dict | None, finished: dict[str, float]) -> None:
        self._progress.append(self._progress.latest(), basis=basis, finished=finished)

    def _timed(self, stage: str) -> float:
        start_time = time.monotonic()
        self.run_stage(stage)
        return round(time.monotonic() - start_time, 1)

    def _basis(self) -> dict:
        """Return the raw table fingerprints and settings that determine the outputs."""
        spark = self.out.spark
        paths = [get_table_path(self.data_dir, name) for name in RAW_TABLES]
        fingerprints = map_parallel(
            spark, lambda path: files.compute_fingerprint(spark, path), paths
        )
        return {
            "tables": dict(zip(RAW_TABLES, fingerprints)),
            "learners": list(map(repr, self.learners)),
            "search_seconds": self.search_seconds,
        }

"""Model promotion: replace the deployed forests only if a candidate ranks the same customers better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftline.models.bundle import Bundle, publish_bundle
from liftline.models.forests import ForestPair
from liftline.models.learners import Learner, get_default_learner
from liftline.models.tlearner import load_saved_trees
from liftline.operators.members import join_members
from liftline.operators.metrics import compute_qini_areas
from liftline.operators.tiers import fit_quartiles
from liftline.plans import inputs, outputs, scoring, training
from liftline.runtime import collect_bounded, materialize, ensure_min_partitions
from liftline.sources.reports import render_table
from liftline.sources.tables import read_table
from liftline.sources.workspace import Workspace

_LABEL_COLUMNS = ("client_id", "treatment_flg", "target")


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
    learner: Learner = get_default_learner("random_forest"),
) -> DataFrame:
    """Retrain the forest pair, and publish it if its validation Qini beats the deployed pair's.

    The deployed bundle is loaded from ``bundle_dir``. If that is not given, the forests in
    ``data_dir`` are first deployed to the output directory. Returns each labelled customer with
    both pairs' uplift scores, plus the score and tier served after the promotion decision.
    """
    out = Workspace.open(spark, out_dir)
    bundle_folder = Workspace.open(spark, bundle_dir or out.path(outputs.BUNDLE))
    deployed = (
        Bundle.load(bundle_folder)
        if bundle_dir
        else scoring.deploy_forests(bundle_folder, data_dir)
    )

    members = inputs.member_inputs(spark, data_dir)
    cohort = materialize(
        join_members(read_table(spark, data_dir, "uplift_train"), members)
    )
    design = training.create_and_save_split(out, cohort)
    training.fit_and_save(out, design, learner)
    trees, encoding = load_saved_trees(training.get_model_dir(out, learner.family))
    df = ensure_min_partitions(
        materialize(cohort.join(design.rows.select("client_id", "split"), "client_id"))
    )
    df = _add_uplift_score(deployed.forests, df, "deployed_uplift")
    candidate = ForestPair.from_table(trees, encoding)
    df = materialize(_add_uplift_score(candidate, df, "candidate_uplift"))

    qini = _compute_validation_qini(df)
    promoted = qini["candidate"] > qini["deployed"]
    if promoted:
        publish_bundle(
            bundle_folder, trees, encoding, fit_quartiles(members).thresholds
        )
    sections = {
        "Validation customers": render_table(
            ("pair", "qini_coefficient"), qini.items()
        ),
        "Decision": (
            "The candidate was promoted." if promoted else "The deployed pair stays."
        ),
    }
    out.write_report(outputs.PROMOTION_REPORT, "Retraining", sections)

    served = Bundle.load(bundle_folder)
    return _add_uplift_score(served.forests, df, "served_uplift").select(
        *_LABEL_COLUMNS,
        "split",
        "deployed_uplift",
        "candidate_uplift",
        lit(qini["deployed"]).alias("deployed_qini"),
        lit(qini["candidate"]).alias("candidate_qini"),
        lit(promoted).alias("promoted"),
        "served_uplift",
        served.thresholds.classify().alias("ltv_cluster"),
    )


def _add_uplift_score(
    forests: ForestPair, rows: DataFrame, output_col: str
) -> DataFrame:
    return forests.score(rows).select(
        *rows.columns, col("uplift_score").alias(output_col)
    )


def _compute_validation_qini(rows: DataFrame) -> dict[str, float]:
    unpivot_expr = (
        "stack(2, 'deployed', deployed_uplift, 'candidate', candidate_uplift)"
    )
    validation = rows.filter("split = 'validation'")
    scores = validation.selectExpr(
        *_LABEL_COLUMNS, f"{unpivot_expr} AS (pair, uplift_score)"
    )
    areas = compute_qini_areas(scores, ["pair"]).select("pair", "qini_coefficient")
    return dict(sorted(collect_bounded(areas, "models")))

"""Test that bundles and model pairs, as Spark ML stages, predict the same after save and load."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from liftline.models.bundle import RESPONSE_COLUMNS, Bundle, RequestScorer
from liftline.models.encoding import FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.models.tlearner import TLearner
from liftline.operators.tiers import TierThresholds
from liftline.plans import inputs, requests, scoring
from liftline.runtime import materialize
from liftline.schema import ARMS
from liftline.sources.tables import read_table, get_table_path
from liftline.streaming.requests import REQUEST_SCHEMA
from liftline.streaming.runner import Pace, append_stream, read_file_stream
from tests.support import FAST_LEARNERS


@pytest.fixture(scope="module")
def bundle(spark, awkward_dir):
    return inputs.load_deployed_bundle(spark, awkward_dir)


@pytest.fixture(scope="module")
def members(spark, awkward_dir):
    return materialize(inputs.member_inputs(spark, awkward_dir))


def save_and_reload_pipeline(workspace, *stages):
    PipelineModel(list(stages)).save(workspace.path("pipeline"))
    return PipelineModel.load(workspace.path("pipeline"))


def test_forest_pair_round_trips_through_table(spark, awkward_dir, bundle):
    trees_df = bundle.forests.to_table(spark)
    assert trees_df.dtypes == read_table(spark, awkward_dir, "forest_trees").dtypes
    restored = ForestPair.from_table(trees_df, bundle.forests.encoding)
    np.testing.assert_equal(dict(restored.trees), dict(bundle.forests.trees))


def test_saved_pipeline_preserves_bundle_params_and_predictions(bundle, members, out):
    thresholds = TierThresholds(
        30.0, 40.0, 50.0, ("young", "grown", "ripe", "it's old")
    )
    stage = Bundle(bundle.forests, thresholds, valueCol="age").setParams(numReasons=2)
    adult_filter = SQLTransformer(statement="SELECT * FROM __THIS__ WHERE age >= 18")
    pipeline = save_and_reload_pipeline(out, adult_filter, stage)
    assert (
        pipeline.stages[1].uid == stage.uid
        and pipeline.stages[1].thresholds == thresholds
    )
    rows = sorted(pipeline.transform(members).collect())
    assert rows == sorted(stage.transform(members.filter("age >= 18")).collect())
    assert {len(row.top_features) for row in rows if row.features} == {2}
    assert all((row.ltv_cluster == "it's old") == (row.age > 50) for row in rows)


def test_transform_param_overrides_do_not_mutate_stage(bundle, members):
    assert "top_features" in bundle.transform(members, {bundle.numReasons: 1}).columns
    assert "top_features" not in bundle.transform(members).columns
    with pytest.raises(ValueError, match="lacks required columns: worth"):
        bundle.transform(members, {bundle.valueCol: "worth"})


def test_saved_request_scorer_supports_batch_and_streaming(
    spark, awkward_dir, bundle, out
):
    pipeline = save_and_reload_pipeline(
        out, RequestScorer(bundle.forests, bundle.thresholds)
    )
    expected = sorted(requests.score_requests(spark, awkward_dir).collect())
    path = get_table_path(awkward_dir, "scoring_requests")
    batch_df = pipeline.transform(spark.read.parquet(path))
    assert "received_at" in batch_df.columns
    assert sorted(batch_df.select(*RESPONSE_COLUMNS).collect()) == expected
    stream_df = pipeline.transform(
        read_file_stream(spark, path, REQUEST_SCHEMA, Pace())
    )
    responses_df = append_stream(
        stream_df.select(*RESPONSE_COLUMNS), out.folder("answers"), Pace()
    )
    assert sorted(responses_df.collect()) == expected


def test_saved_stages_and_published_bundles_are_interchangeable(
    spark, awkward_dir, bundle, out
):
    scoring.deploy_forests(out.folder("published"), awkward_dir)
    scorer = RequestScorer.load(out.path("published"))
    scorer.save(out.path("stage"))
    with pytest.raises(FileExistsError):
        scorer.save(out.path("published"))
    scorer.setParams(numReasons=3).write().overwrite().save(out.path("stage"))
    assert RequestScorer.load(out.path("stage")).getOrDefault("numReasons") == 3
    loaded_bundle = inputs.load_deployed_bundle(
        spark, awkward_dir, bundle_dir=out.path("stage")
    )
    assert (loaded_bundle.thresholds, loaded_bundle.getOrDefault("numReasons")) == (
        bundle.thresholds,
        0,
    )


def test_partially_saved_stage_reports_missing_artifacts(bundle, out, monkeypatch):
    monkeypatch.setattr(
        "liftline.sources.workspace.Workspace.write_json", lambda *_: None
    )
    with pytest.raises(
        FileNotFoundError, match="lacks: feature order, tier thresholds"
    ):
        save_and_reload_pipeline(out, bundle)


@pytest.mark.parametrize(
    "learner", FAST_LEARNERS[:2], ids=lambda learner: learner.family
)
def test_fitted_tlearner_round_trips_through_saved_pipeline(spark, out, learner):
    train_df = spark.range(200).selectExpr(
        "string(id) AS client_id",
        "id % 2 AS treatment_flg",
        "int(id % 7 + id % 3 > 4) AS target",
        "array(double(id % 7)) AS features",
    )
    model = TLearner(learner, FeatureEncoding((), ("visits",))).fit(train_df)
    pipeline = save_and_reload_pipeline(out, model)
    assert pipeline.stages[0].encoding == model.encoding and set(model.models) == set(
        ARMS
    )
    assert pipeline.transform(train_df).collect() == model.transform(train_df).collect()

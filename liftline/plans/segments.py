"""Interpretable customer segments, with treatment effects validated on holdout data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.functions.expressions import named_columns, string_at
from liftline.models.segments import SegmentModel, UpliftSegmenter
from liftline.operators.experiment import response_rates
from liftline.plans import inputs, outputs, training
from liftline.runtime import MaterializedSummary, materialize
from liftline.sources.versioned import publish_release, get_latest_release
from liftline.sources.workspace import Workspace


def uplift_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit up to eight segments that differ in uplift, and evaluate each on the validation set.

    The rules are saved so they can be loaded with ``load_segment_model`` for other customers.
    """
    out = Workspace.open(spark, out_dir)
    dataset = training.create_and_save_split(
        out, materialize(inputs.load_labelled_inputs(spark, data_dir))
    )
    model = UpliftSegmenter(dataset.encoding).fit(
        dataset.rows.filter("split = 'train'")
    )
    publish_release(
        out.folder(outputs.SEGMENT_RULES), lambda release: model.save(release.root)
    )
    segmented_df = model.transform(dataset.rows).drop("features")
    effects = MaterializedSummary.compute(compute_segment_effects(segmented_df, model))
    sections = {
        "Segments, by their uplift in training": effects.rows.orderBy("segment")
    }
    out.write_report(outputs.SEGMENT_REPORT, "Uplift segments", sections)
    joined_df = segmented_df.join(
        effects.for_join().select("segment", "validation_uplift"), "segment"
    )
    return joined_df.select(*segmented_df.columns, "validation_uplift")


def load_segment_model(out: Workspace) -> SegmentModel:
    """Load the latest segment model saved to the workspace by ``uplift_segments``."""
    return SegmentModel.load(get_latest_release(out.folder(outputs.SEGMENT_RULES)).root)


def compute_segment_effects(segmented_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each segment's rule with its arm sizes, uplift and standard error per split.

    Rules are selected on training uplift, so only the validation estimates are unbiased.
    """
    variances = (
        f"try_divide(rate_{arm} * (1 - rate_{arm}), n_{arm})"
        for arm in ("treated", "control")
    )
    metric_templates = {
        "treated": "nvl(max(n_treated) {}, 0)",
        "control": "nvl(max(n_control) {}, 0)",
        "uplift": "max(difference) {}",
        "se": f"max(sqrt({' + '.join(variances)})) {{}}",
    }
    agg_exprs = {
        f"{split}_{name}": template.format(f"FILTER (WHERE split = '{split}')")
        for split in ("train", "validation")
        for name, template in metric_templates.items()
    }
    grouped_rates = response_rates(segmented_df, ["segment", "split"]).groupBy(
        "segment"
    )
    return grouped_rates.agg(
        *named_columns(rule=string_at(model.describe(), "segment - 1"), **agg_exprs)
    )

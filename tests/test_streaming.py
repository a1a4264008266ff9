"""Tests that streams match batch results regardless of arrival order, batch size and restarts."""

import os
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from liftline.plans.requests import score_requests
from liftline.streaming import purchases, purchases_sql, requests
from liftline.streaming.runner import Pace
from tests import awkward_data
from tests.support import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class StreamSourceDir:
    """A streaming source directory that receives one table's shuffled rows in three part files."""

    def __init__(self, folder, table_name):
        tables = awkward_data.generate_tables()
        self.folder = folder
        self.table = table_name
        self.rows = tables[table_name]
        random.Random(1).shuffle(self.rows)
        trees_path = folder / "forest_trees.parquet"
        awkward_data.write_table(trees_path, "forest_trees", tables["forest_trees"])

    def deliver(self, *part_ids):
        for part_id in part_ids:
            path = self.folder / f"{self.table}.parquet" / f"part-{part_id}.parquet"
            awkward_data.write_table(path, self.table, self.rows[part_id::3])
            backdated_mtime = path.stat().st_mtime - part_id * 30 * 86_400
            os.utime(path, (backdated_mtime, backdated_mtime))
        return str(self.folder)


def test_receipts_are_written_exactly_once_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, out
):
    source = StreamSourceDir(tmp_path, "purchases")
    for part_ids in ([0], [1, 2], []):
        result_df = purchases.stream_receipts(
            spark, source.deliver(*part_ids), out.root, ONE_FILE_PER_BATCH
        )
    assert_matches_sql(result_df, awkward_dir, purchases_sql.STREAM_RECEIPTS)


def test_lifetime_value_recovers_from_failed_batch(
    spark, awkward_dir, tmp_path, out, stop_before_commit
):
    source = StreamSourceDir(tmp_path, "purchases")
    stop_before_commit(2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        purchases.stream_lifetime_value(
            spark, source.deliver(0, 1), out.root, ONE_FILE_PER_BATCH
        )
    result_df = purchases.stream_lifetime_value(
        spark, source.deliver(2), out.root, ONE_FILE_PER_BATCH
    )
    assert_matches_sql(result_df, awkward_dir, purchases_sql.STREAM_LIFETIME_VALUE)


def test_streaming_scores_match_batch_scores_across_restarts(
    spark, awkward_dir, tmp_path, out
):
    source = StreamSourceDir(tmp_path, "scoring_requests")
    for part_ids in ([0], [1, 2], []):
        result_df = requests.score_request_stream(
            spark, source.deliver(*part_ids), out.root, ONE_FILE_PER_BATCH
        )
    assert sorted(result_df.collect()) == sorted(
        score_requests(spark, awkward_dir).collect()
    )


def test_monitor_counts_late_requests_in_their_event_time_window(
    spark, awkward_dir, tmp_path, out, stop_before_commit
):
    source = StreamSourceDir(tmp_path, "scoring_requests")
    stop_before_commit(2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        requests.stream_request_monitor(
            spark, source.deliver(0, 1), out.root, ONE_FILE_PER_BATCH
        )
    result_df = requests.stream_request_monitor(
        spark, source.deliver(2), out.root, ONE_FILE_PER_BATCH
    )

    uplifts = {
        r.request_id: r.uplift_score
        for r in score_requests(spark, awkward_dir).collect()
    }
    hourly_scores = defaultdict(list)
    for row in source.rows:
        hourly_scores[row["received_at"].replace(minute=0), row["channel"]] += [
            uplifts[row["request_id"]]
        ]
    expected = []
    for key, scores in hourly_scores.items():
        valid_scores = [score for score in scores if score is not None]
        n_included = sum(score > 0 for score in valid_scores)
        mean = fmean(valid_scores) if valid_scores else None
        expected.append(
            (*key, len(scores), len(scores) - len(valid_scores), n_included, mean)
        )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "job", [purchases.stream_receipts, purchases.stream_lifetime_value]
)
def test_empty_source_returns_empty_table_and_preserves_spark_conf(
    spark, tmp_path, job
):
    (tmp_path / "purchases.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert job(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == original_conf

"""Test BatchLog deduplication against a Python set, plus compaction and partition pruning."""

import random
from datetime import datetime

import pytest

from liftline.runtime import create_local_df
from liftline.sources import ledger
from liftline.sources.ledger import BatchLog

ENTRY_SCHEMA = "id long, moment timestamp_ntz"
TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    *(datetime(2024, 3, day, 2, 30) for day in (9, 10, 11)),
]


@pytest.fixture(autouse=True)
def few_batches(monkeypatch):
    monkeypatch.setattr(ledger, "MAX_BATCHES", 3)


@pytest.mark.parametrize("time", ["moment", None])
def test_deduplicates_rows_across_compactions(spark, out, time):
    rng, seen = random.Random(0), set()
    all_entries = [
        (entry_id, timestamp)
        for entry_id in (None, 1, 2, 3)
        for timestamp in TIMESTAMPS
    ]
    batch_log = BatchLog(
        out, create_local_df(spark, [], ENTRY_SCHEMA).schema, time=time
    )
    for n_entries in (0, 6, 6, 0, 6, len(all_entries)):
        entries = rng.sample(all_entries, n_entries)
        batch_log = batch_log.extended(create_local_df(spark, entries, ENTRY_SCHEMA))
        actual = [tuple(row) for row in batch_log.newest().collect()]
        assert sorted(actual, key=repr) == sorted(set(entries) - seen, key=repr)
        assert len(batch_log.batches) <= ledger.MAX_BATCHES
        seen.update(entries)


def test_compacts_small_batches_without_rewriting_large_batch(spark, out):
    versions = [BatchLog(out, spark.range(1).schema).extended(spark.range(200_000))]
    for i in range(1, 5):
        versions.append(versions[-1].extended(spark.range(-i, 1)))
    assert versions[-1].batches[0] == versions[0].batches[0]
    written = {batch for version in versions for batch in version.batches}
    assert versions[-1].superseded() == sorted(
        map(out.path, written - set(versions[-1].batches))
    )
    assert versions[1].newest().collect() == [(-1,)]


def test_between_lists_only_partitions_in_date_range(spark, out):
    entries_df = create_local_df(spark, list(enumerate(TIMESTAMPS)), ENTRY_SCHEMA)
    batch_log = BatchLog(out, entries_df.schema, time="moment").extended(entries_df)
    in_range_df = batch_log.between(TIMESTAMPS[2], TIMESTAMPS[3])
    assert in_range_df.collect() == [(3, TIMESTAMPS[3])]
    partitions = sorted(path.split("/")[-2] for path in in_range_df.inputFiles())
    assert partitions == ["day=2024-03-09", "day=2024-03-10"]
    for start, end in [
        (None, TIMESTAMPS[4]),
        (datetime(2023, 1, 1), datetime(2023, 2, 1)),
    ]:
        assert batch_log.between(start, end).collect() == []

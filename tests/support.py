"""Test helpers for comparing Spark results with DuckDB and with each other."""

import csv
import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark import inheritable_thread_target

from liftline.models.learners import Learner

# One small learner per model family, for tests of the pipeline rather than model quality.
FAST_LEARNERS = (
    Learner("logistic_regression", {"C": 1.0, "maxIter": 30}),
    Learner(
        "random_forest",
        {"numTrees": 12, "maxDepth": 4, "featureSubsetStrategy": "sqrt"},
    ),
    Learner("boosted_trees", {"maxIter": 5, "maxDepth": 3}),
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def query_duckdb(data_dir, sql):
    """Run a DuckDB query and return the rows as a list of dictionaries."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def load_forest_nodes(data_dir):
    """Load each tree's node list for the treatment and control forests, keyed by arm."""
    trees = query_duckdb(data_dir, "FROM forest_trees")
    return {
        arm: [t["nodes"] for t in trees if t["arm"] == arm]
        for arm in ("treatment", "control")
    }


def read_csv_rows(csv_dir):
    """Read the rows of a CSV export as dictionaries of strings, in file name order."""
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(t), str(t).lower()) for t in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that two lists hold the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(found, wanted), f"{tuple(found)} != {tuple(wanted)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark, calls, n_threads=6):
    """Run independent calls in a thread pool and return their completed futures by key.

    Small Spark jobs spend most of their time waiting when run sequentially.
    """
    with ThreadPoolExecutor(n_threads) as pool:
        return {
            k: pool.submit(inheritable_thread_target(spark)(call))
            for k, call in calls.items()
        }


def collect_task_metrics(spark, log_dir, action):
    """Run an action and return its task metrics, using a dedicated event log in a new `log_dir`."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    log_args = (jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()))
    log_conf = jvm.org.apache.spark.SparkConf(False)
    for option in ("compress", "rolling.enabled"):
        log_conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *log_args, log_conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as file:
        events = [json.loads(line) for line in file if '"Task Metrics"' in line]
    return [event["Task Metrics"] for event in events]


def measure_shuffle_rows(spark, log_dir, action):
    """Run an action and return the total number of shuffle records written."""
    tasks = collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def measure_shuffle_bytes(spark, log_dir, action):
    """Run an action and return the total number of shuffle bytes written."""
    tasks = collect_task_metrics(spark, log_dir, action)
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

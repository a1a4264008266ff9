"""Customer tables updated incrementally from new purchase shards, without rereading old ones.

Each store keeps a log of processed receipts so that redelivered receipts are deduplicated. The
rows, the log and the list of applied shards are committed together, so applying a shard is atomic
and idempotent.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liftline.functions.expressions import with_columns
from liftline.functions.times import timestamp_literal
from liftline.operators import totals
from liftline.operators.combine import union_shards
from liftline.operators.features import build_features_from_totals
from liftline.operators.receipts import (
    dedup_receipts,
    drop_null_client_ids,
    compute_leakage_cutoff,
    filter_pre_cutoff,
)
from liftline.runtime import run_parallel
from liftline.schema import LIFETIME_FEATURES, LINE_COLUMNS
from liftline.sources.ledger import BatchLog
from liftline.sources.versioned import VersionedTable
from liftline.sources.workspace import Workspace

logger = logging.getLogger(__name__)


class _CustomerStore:
    """A table with one row per customer, whose commit metadata lists the batches of its logs."""

    def __init__(self, folder: Workspace) -> None:
        self._table = VersionedTable(folder, ["client_id"])

    def superseded(self) -> list[str]:
        """List unreferenced table and log folders. Delete them only while no job runs."""
        folder = self._table.folder
        metadata = self._table.notes()
        stale_paths = self._table.superseded()
        for name in ("receipts", "pairs"):
            stale_paths += BatchLog(
                folder.folder(name), StructType(), metadata.get(name, ())
            ).superseded()
        return stale_paths


class LifetimeStore(_CustomerStore):
    """Lifetime features per customer. A merge upserts only the affected customers."""

    def read(self) -> DataFrame:
        """Read the table, with ``merge_action`` showing the latest shard's effect on each row."""
        latest_merge_number = len(self._table.notes().get("shards", []))
        action_expr = (
            f"IF(merge_number = {latest_merge_number}, merge_action, 'unchanged')"
        )
        return with_columns(self._table.read(), merge_action=action_expr).drop(
            "merge_number"
        )

    def merge(self, shard_name: str, lines_df: DataFrame) -> None:
        """Merge the new receipts in ``lines_df``, unless the shard was already applied."""
        table, metadata = self._table, self._table.notes()
        if _is_shard_applied(shard_name, metadata):
            return
        shards = [*metadata.get("shards", []), shard_name]
        receipts_df = dedup_receipts(drop_null_client_ids(lines_df))
        receipt_log = _open_receipt_log(table, metadata, receipts_df).extended(
            receipts_df
        )
        new_receipts_df = receipt_log.newest()
        delta_df = totals.build_lifetime_features(new_receipts_df)
        changed_df = with_columns(delta_df, n_stored="0L")
        if metadata:
            stored_df = table.read(keys=new_receipts_df).select(
                "client_id", *LIFETIME_FEATURES
            )
            changed_df = totals.merge_totals(
                changed_df.unionByName(with_columns(stored_df, n_stored="1L"))
            )
        action_expr = "IF(n_stored = 0, 'inserted', 'updated')"
        upsert_df = with_columns(
            changed_df, merge_action=action_expr, merge_number=str(len(shards))
        ).drop("n_stored")
        table.upsert(upsert_df, shards=shards, receipts=receipt_log.batches)


class FeatureStore(_CustomerStore):
    """An incremental customer feature table, equal to a full rebuild from all applied shards.

    The store holds per-customer totals, logs of processed receipts and customer-product pairs,
    and the pending lines dated after the cutoff. A line keeps the product flags it had when it
    was aggregated, so reclassifying the product catalogue requires a new store.
    """

    def read(self) -> DataFrame:
        """Read the feature table, including its ``cutoff`` column."""
        return self._table.read()

    def apply(
        self,
        shard_name: str,
        lines_df: DataFrame,
        members_df: DataFrame,
        products_df: DataFrame,
    ) -> None:
        """Update the features from ``lines_df`` and any pending lines now within the cutoff."""
        table, metadata = self._table, self._table.notes()
        if _is_shard_applied(shard_name, metadata):
            return
        previous_cutoff = metadata.get("cutoff") and datetime.fromisoformat(
            metadata["cutoff"]
        )
        cutoff = max(
            filter(None, [previous_cutoff, compute_leakage_cutoff(lines_df)]),
            default=None,
        )

        valid_lines_df = drop_null_client_ids(lines_df)
        unprocessed_df = valid_lines_df.select(
            "client_id", "transaction_datetime", *LINE_COLUMNS
        )
        if metadata:
            unprocessed_df = unprocessed_df.unionByName(
                table.read_staged([metadata["waiting"]])
            )
        pre_cutoff_df = filter_pre_cutoff(unprocessed_df, cutoff)
        pairs_df = (
            pre_cutoff_df.filter("product_id IS NOT NULL")
            .select("client_id", "product_id")
            .distinct()
        )
        post_cutoff_df = unprocessed_df.filter(
            f"transaction_datetime > {timestamp_literal(cutoff)}"
        )
        receipts_df = dedup_receipts(valid_lines_df)
        previous_receipt_log = _open_receipt_log(table, metadata, receipts_df)
        previous_pair_log = BatchLog(
            table.folder.folder("pairs"), pairs_df.schema, metadata.get("pairs", ())
        )
        receipt_log, pair_log, pending_dir = run_parallel(
            lines_df.sparkSession,
            lambda: previous_receipt_log.extended(receipts_df),
            lambda: previous_pair_log.extended(pairs_df),
            lambda: table.stage("waiting", post_cutoff_df),
        )

        partial_totals = [
            totals.aggregate_receipts(receipt_log.newest(), timestamp_literal(cutoff)),
            totals.aggregate_products(
                totals.to_product_totals_schema(pre_cutoff_df), products_df
            ).drop("n_distinct_products"),
            totals.count_distinct_products(pair_log.newest()),
        ]
        if metadata:
            partial_totals += [
                table.read_staged([metadata["totals"]]),
                _aggregate_receipts_between_cutoffs(
                    previous_receipt_log, previous_cutoff, cutoff
                ),
            ]
        totals_dir = table.stage(
            "totals", totals.merge_totals(union_shards(partial_totals))
        )
        features_df = build_features_from_totals(
            members_df, table.read_staged([totals_dir]), cutoff
        )
        table.replace(
            with_columns(features_df, cutoff=timestamp_literal(cutoff)),
            shards=[*metadata.get("shards", []), shard_name],
            cutoff=cutoff and cutoff.isoformat(),
            receipts=receipt_log.batches,
            pairs=pair_log.batches,
            waiting=pending_dir,
            totals=totals_dir,
        )


def _is_shard_applied(shard_name: str, metadata: dict) -> bool:
    is_applied = shard_name in metadata.get("shards", [])
    if is_applied:
        logger.info("shard %s is in the store already", shard_name)
    return is_applied


def _open_receipt_log(
    table: VersionedTable, metadata: dict, receipts_df: DataFrame
) -> BatchLog:
    folder = table.folder.folder("receipts")
    batches = metadata.get("receipts", ())
    return BatchLog(folder, receipts_df.schema, batches, time="transaction_datetime")


def _aggregate_receipts_between_cutoffs(
    receipt_log: BatchLog, previous_cutoff: datetime | None, cutoff: datetime | None
) -> DataFrame:
    """Compute pre-cutoff totals for logged receipts between the previous and the new cutoff."""
    receipts_df = receipt_log.between(previous_cutoff, cutoff)
    return totals.aggregate_receipts(receipts_df, timestamp_literal(cutoff)).drop(
        *LIFETIME_FEATURES
    )

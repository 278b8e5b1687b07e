"""Persisted bill item totals and status, updated incrementally from newly loaded lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators import billing
from tallyhouse.operators.billing import ITEM_KEY
from tallyhouse.operators.skew import skew_safe_join
from tallyhouse.sources.folders import Folder, materialized, temporary_folder
from tallyhouse.sources.tables import UpsertTable, VersionedTable

_LOAD_KEY = ["loaded_at"]


class ItemStatusStore:
    """Stores per-item ``totals`` and, for each batch, the line count of every load included in them."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.totals = UpsertTable(folder / "bill_item_totals", ITEM_KEY)
        self.loads = VersionedTable(folder / "counted_loads")

    def upsert(self, incoming_totals: DataFrame, batch_id: int) -> None:
        """Upsert ``billing.aggregate_billable_totals`` output, ranking existing rows only for the affected items."""
        with temporary_folder(self.spark) as scratch:
            existing_totals = None
            if self.totals.batches():
                incoming_totals = materialized(incoming_totals, scratch)
                existing_totals = self.totals.read(
                    only=incoming_totals.select(*ITEM_KEY)
                )
            self.totals.commit(
                billing.merge_item_totals(existing_totals, incoming_totals), batch_id
            )

    def refresh(
        self, lines: DataFrame, accounts: DataFrame, billable: DataFrame
    ) -> int:
        """Incrementally update the totals to cover all loaded lines and return the committed batch ID.

        Lines have no primary key, and late-arriving lines can have any ``loaded_at``, so changes are detected from
        row counts per load, which scans only that column. New loads are added to the totals. If a processed load has
        grown, its new lines cannot be identified, so its items are fully recomputed. The input must be append-only.
        """
        committed_batches = self.totals.batches()
        batch_id = self.loads.commit(
            lines.groupBy(*_LOAD_KEY).agg(count("*").alias("lines"))
        )
        with temporary_folder(self.spark) as scratch:
            if committed_batches:
                new_lines, lines_to_reprocess = self._uncounted(
                    lines, committed_batches[-1], batch_id, scratch
                )
            else:
                new_lines, lines_to_reprocess = lines, None
            incoming_totals = billing.aggregate_billable_totals(
                new_lines, accounts, billable
            )
            if lines_to_reprocess is not None:
                incoming_totals = incoming_totals.union(
                    billing.aggregate_billable_totals(
                        lines_to_reprocess, accounts, billable, complete=True
                    )
                )
            self.upsert(incoming_totals, batch_id)
        return batch_id

    def _uncounted(
        self, lines: DataFrame, previous_batch_id: int, batch_id: int, scratch: Folder
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the new lines to add, and all lines of items that need recomputing (``None`` if no items do)."""
        previous_counts = self.loads.read_batch(previous_batch_id).withColumnRenamed(
            "lines", "counted"
        )
        changed_loads = (
            self.loads.read_batch(batch_id)
            .join(previous_counts, _LOAD_KEY, "full")
            .fillna(0)
            .filter("lines != counted")
        )
        changed_loads = materialized(changed_loads, scratch)
        is_known_load = col("counted") > 0
        min_loaded_at, has_late_lines, has_deleted_lines = changed_loads.agg(
            F.min("loaded_at"), bool_or(is_known_load), expr("any(lines < counted)")
        ).first()
        if has_deleted_lines:
            raise ValueError(
                "lines of an earlier load have disappeared; build the table anew in another folder"
            )
        # A literal lower bound enables partition pruning when the table is partitioned by load.
        recent_lines = (
            lines.filter(col("loaded_at") >= timestamp_ntz_literal(min_loaded_at))
            if min_loaded_at
            else lines.limit(0)
        )
        new_lines = recent_lines.join(
            changed_loads.filter(~is_known_load), _LOAD_KEY, "left_semi"
        )
        if not has_late_lines:
            return new_lines, None
        stale_items = materialized(
            recent_lines.join(changed_loads.filter(is_known_load), _LOAD_KEY)
            .select(*ITEM_KEY)
            .distinct(),
            scratch,
        )
        return skew_safe_join(
            new_lines, stale_items, ITEM_KEY, "left_anti"
        ), skew_safe_join(lines, stale_items, ITEM_KEY, "left_semi")

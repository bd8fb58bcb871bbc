"""Upserts and deletes on partitioned Parquet tables, applied exactly once."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import quoted
from skyledger.operators.bloom import bloom_filtered_join
from skyledger.operators.joins import (
    partition_pruning_filter,
    distinct_values,
    lookup_join,
    net_rows,
)
from skyledger.sources import files
from skyledger.sources.layout import find_bulk_partitions
from skyledger.sources.scratch import stage, stage_compressed
from skyledger.sources.warehouse import Table


@dataclass(frozen=True)
class PartitionRewrite:
    """A plan to overwrite the partitions present in `rows`. Partitions in `may_empty` that get no rows are cleared.

    On the initial load, `bulk` partitions are written without a shuffle; later changes detect them automatically.
    Rows that fail the `may_differ` predicate are known to be unchanged and are not passed to `before_change`.
    """

    rows: DataFrame
    may_empty: Sequence = ()
    bulk: Sequence = ()
    may_differ: Column | str = "true"


class MutableTable(Table):
    """A table with one partition column, updated in place by changes with sequential IDs starting at 0.

    Parquet has no MERGE, so each change rewrites the affected partitions. The new data is first staged
    alongside the table: an interrupted change is recovered from the staged data, and a committed one
    is skipped. The initial load must also be applied as a change, not through `write`.
    """

    def load(self, df: DataFrame) -> None:
        """Run the initial load as change 0, unless it has already been applied."""
        self.rewrite(0, lambda _: PartitionRewrite(df))

    def level_with(self, df: DataFrame) -> None:
        """Sync the table to match `df` exactly, rewriting only the partitions that differ."""
        self.rewrite(
            self.next_change(), lambda existing_df: self._levelling(existing_df, df)
        )

    def correct(
        self, label: str, df: DataFrame, ignore_columns: Sequence[str] = ()
    ) -> None:
        """Sync like `level_with`, once per label and between numbered changes, without comparing `ignore_columns`."""
        self.finish_pending()
        if not self._is_new() and not files.exists(
            self.spark, f"{self._notes}/applied/{label}"
        ):
            self._apply(label, self._levelling(self.read().drop(*ignore_columns), df))

    def append(self, change_id: int, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._add(
            change_id,
            df,
            lambda existing_df, incoming_df: existing_df.unionByName(incoming_df),
        )

    def upsert(
        self,
        change_id: int,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert one row per key. `combine` merges a key's existing and incoming rows; other rows are unchanged."""

        def upsert_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                existing_df,
                incoming_df.select(*keys, F.lit(True).alias("_matched")),
                keys,
                "left",
            )
            matched_df, unmatched_df = (
                joined_df.where(predicate).drop("_matched")
                for predicate in ("_matched", "_matched IS NULL")
            )
            return unmatched_df.unionByName(
                combine(matched_df.unionByName(incoming_df))
            )

        self._add(change_id, df, upsert_rows)

    def merge(
        self,
        change_id: int,
        compute_diff: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        bulk: Sequence = (),
    ) -> None:
        """Delete and insert rows. `compute_diff` maps the existing rows to (keys to delete, rows to insert).

        The keys DataFrame has a subset of the columns and is evaluated more than once. It must include the
        partition column and cover every partition that receives inserts. For `bulk`, see `PartitionRewrite`.
        """

        def build_plan(existing_df: DataFrame) -> PartitionRewrite:
            keys_df, inserts_df = compute_diff(existing_df)
            if self._is_new():
                return PartitionRewrite(inserts_df, bulk=bulk)
            affected_partitions = distinct_values(keys_df, self._partition)
            retained_df = bloom_filtered_join(
                existing_df.where(F.col(self._partition).isin(affected_partitions)),
                keys_df,
                keys_df.columns,
                "left_anti",
            )
            return PartitionRewrite(
                retained_df.unionByName(inserts_df.select(*retained_df.columns)),
                may_empty=affected_partitions,
            )

        self.rewrite(change_id, build_plan)

    def rewrite(
        self, change_id: int, build_plan: Callable[[DataFrame], PartitionRewrite]
    ) -> None:
        """Apply the rewrite that `build_plan` derives from the existing rows, exactly once."""
        self.finish_pending()
        if files.exists(self.spark, f"{self._notes}/applied/{change_id}"):
            return
        if change_id and not files.exists(
            self.spark, f"{self._notes}/applied/{change_id - 1}"
        ):
            raise ValueError(
                f"{self.name} cannot take change {change_id} before the one that precedes it"
            )
        if self._is_new():
            # There is no data to lose yet, so the initial load skips staging and overwrites any failed attempt.
            initial_plan = build_plan(self.read().limit(0))
            self.write(initial_plan.rows, bulk=initial_plan.bulk)
            if self.before_change:
                self.before_change(
                    self.name, change_id, self.read().limit(0), self.read()
                )
            files.write_text(self.spark, f"{self._notes}/applied/{change_id}")
            return
        self._apply(change_id, build_plan(self.read()))

    def next_change(self) -> int:
        """Complete any interrupted change and return the next change ID."""
        self.finish_pending()
        return files.count_numbered_files(self.spark, f"{self._notes}/applied")

    def finish_pending(self) -> None:
        """Complete a change that was interrupted, if there is one."""
        pending_path = f"{self._notes}/pending"
        if not files.exists(self.spark, pending_path):
            return
        manifest = json.loads(files.read_text(self.spark, pending_path))
        staged_df = self._saved_rows(manifest["rows"])
        self.write(
            staged_df,
            bulk=(
                () if self.ranges else find_bulk_partitions(staged_df, self._partition)
            ),
        )
        for value in manifest["emptied"]:
            self.clear_partition(value)
        files.move(
            self.spark, pending_path, f"{self._notes}/applied/{manifest['change']}"
        )

    @property
    def _partition(self) -> str:
        (partition_column,) = self.partition_by
        return partition_column

    @property
    def _notes(self) -> str:
        return self.warehouse.progress(f"{self.name}_changes")

    def _apply(self, change_id: int | str, plan: PartitionRewrite) -> None:
        staging_folder = files.OwnFolder(self.spark, self._notes, "rows")
        writer = plan.rows.select(*map(quoted, self.schema.names)).write
        writer.mode("append").parquet(staging_folder.path, compression=self.compression)
        staged_df = self._saved_rows(staging_folder.path)
        staged_partitions = (
            distinct_values(staged_df, self._partition)
            if plan.may_empty or self.before_change
            else []
        )
        if self.before_change:
            is_overwritten = F.col(self._partition).isin(
                [*staged_partitions, *plan.may_empty]
            )
            old_df, new_df = (
                df.where(plan.may_differ)
                for df in (self.read().where(is_overwritten), staged_df)
            )
            self.before_change(self.name, change_id, old_df, new_df)
        partitions_to_clear = sorted(
            map(str, set(plan.may_empty) - set(staged_partitions))
        )
        manifest = {
            "change": change_id,
            "rows": staging_folder.path,
            "emptied": partitions_to_clear,
        }
        files.write_text(self.spark, f"{self._notes}/pending", json.dumps(manifest))
        self.finish_pending()
        staging_folder.remove()

    def _levelling(self, existing_df: DataFrame, df: DataFrame) -> PartitionRewrite:
        desired_df = stage_compressed(df.select(*map(quoted, self.schema.names)))
        if self._is_new():
            return PartitionRewrite(
                desired_df, bulk=find_bulk_partitions(desired_df, self._partition)
            )
        changed_partitions = distinct_values(
            net_rows(existing_df, desired_df), self._partition
        )
        return PartitionRewrite(
            desired_df.where(F.col(self._partition).isin(changed_partitions)),
            may_empty=changed_partitions,
        )

    def _add(
        self,
        change_id: int,
        df: DataFrame,
        merge_rows: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in `df` with `merge_rows` applied to their existing and incoming rows."""

        def build_plan(existing_df: DataFrame) -> PartitionRewrite:
            if self._is_new():
                return PartitionRewrite(df)
            incoming_df = stage(df)
            return PartitionRewrite(
                merge_rows(
                    existing_df.where(
                        partition_pruning_filter(incoming_df, self._partition)
                    ),
                    incoming_df,
                )
            )

        self.rewrite(change_id, build_plan)

    def _is_new(self) -> bool:
        return not files.exists(self.spark, f"{self._notes}/applied/0")

    def _saved_rows(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

"""Refresh reports incrementally, one delivery at a time, and log what each refresh changed."""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.analytics.reports import REPORTS, get_source_row_count
from skyledger.functions.times import utc_date
from skyledger.functions.values import sum_if
from skyledger.operators.joins import net_rows
from skyledger.session import run_concurrently
from skyledger.sources import files
from skyledger.sources.appending import AppendTable, BatchCommitLog
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.flow import Branch, Flow
from skyledger.streaming.gold import INTERNAL_COLUMNS
from skyledger.streaming.runner import for_each_batch

REFRESH_LOG = "report_refresh_log"
_TOTALS = ("row_count", "records")
_REFRESH_METRICS = (*_TOTALS, "rows_added", "rows_removed")


def _changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Like `net_rows`, but skip the shuffle for readings newer than every row in `old`, since they cannot match."""
    if "event_ts" not in old.columns:
        return net_rows(old, new)
    event_micros = F.unix_micros("event_ts")
    (max_old_micros,) = old.agg(F.max(event_micros)).first()
    is_newer = F.lit(True) if max_old_micros is None else event_micros > max_old_micros
    return net_rows(old, new.where(~is_newer)).union(
        new.where(is_newer).select(*old.columns, F.lit(1))
    )


class RefreshLog:
    """An audit log with one row per refresh and report: the resulting size and the rows added and removed.

    Only overwritten partitions are compared, and totals are carried forward from the previous refresh.
    Metrics are recorded before a change is applied, so retries do not double count. Changes made by
    retention cleanup between two refreshes are attributed to the later one.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._tallies = warehouse.progress("report_tallies")
        self.table = AppendTable(
            warehouse,
            REFRESH_LOG,
            "delivery timestamp, table_name string, row_count bigint, records bigint, rows_added bigint, "
            "rows_removed bigint, delivery_date date",
            "What the refresh for each delivery changed in each report.",
            partition_by=["delivery_date"],
            arrives_in_order=True,
        )

    def tally(
        self, report_name: str, change: int | str, old: DataFrame, new: DataFrame
    ) -> None:
        """Record metrics for the diff between the rows about to be written and the rows they replace."""
        metrics_path = (
            f"{self._tallies}/{self.table.notes.count()}/{report_name}/{change}"
        )
        if files.exists(self._spark, metrics_path):
            return
        diff_df = _changed_rows(old.drop(*INTERNAL_COLUMNS), new)
        net = F.col("net")
        sums = [
            F.sum(net),
            F.sum(net * get_source_row_count(diff_df)),
            sum_if("net", net > 0),
            -sum_if("net", net < 0),
        ]
        metrics = diff_df.agg(*map(F.zeroifnull, sums)).first()
        files.write_text(
            self._spark,
            metrics_path,
            json.dumps(dict(zip(_REFRESH_METRICS, metrics, strict=True))),
        )

    def complete(self, refresh_id: int, delivery: datetime) -> None:
        """Log a refresh whose changes have all been applied."""
        previous_metrics = (
            self.table.notes.read(refresh_id - 1)["figures"] if refresh_id else {}
        )
        metrics_by_report = {
            report.name: self._figures(
                refresh_id, report.name, previous_metrics.get(report.name, {})
            )
            for report in REPORTS
        }
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                *[
                    F.lit(metrics[key]).cast("long").alias(key)
                    for key in _REFRESH_METRICS
                ],
            )
            for name, metrics in metrics_by_report.items()
        ]
        metrics_df = self._spark.range(0, 1, numPartitions=1).select(
            F.inline(F.array(*entries))
        )
        log_df = metrics_df.withColumns(
            {"delivery": F.lit(delivery), "delivery_date": utc_date(F.lit(delivery))}
        )
        self.table.append(refresh_id, log_df, figures=metrics_by_report)

    def _figures(
        self, refresh_id: int, report_name: str, previous_metrics: dict[str, int]
    ) -> Counter:
        metrics = Counter({name: previous_metrics.get(name, 0) for name in _TOTALS})
        folder = f"{self._tallies}/{refresh_id}/{report_name}"
        for change in files.list_children(self._spark, folder):
            metrics.update(
                json.loads(files.read_text(self._spark, f"{folder}/{change}"))
            )
        return metrics


class DeliveryFlow(Flow):
    """A flow that refreshes its reports once per delivery, in order, no matter how far ahead ingestion is.

    A delivery is the data ingested between two calls to `close_delivery`. Closing one writes a commit log entry,
    and a stream over that log triggers the refreshes. The clock must advance from one delivery to the next.
    """

    def __init__(self, *args):
        super().__init__(*args)
        self.log, self._deliveries = RefreshLog(self.warehouse), BatchCommitLog(
            self.warehouse, "delivery"
        )
        for table in (
            self.alerts.table,
            self.reports.volume,
            self.reports.signal,
            self.reports.table,
        ):
            table.before_change = self.log.tally

    def close_delivery(self, last_batch: int) -> None:
        number = self._deliveries.count()
        previous_delivery = self._deliveries.read(number - 1)
        first_batch = previous_delivery["last_batch"] + 1 if previous_delivery else 0
        commits = [
            self.ingest.table.notes.read(batch_id)
            for batch_id in range(first_batch, last_batch + 1)
        ]
        if not commits:
            return
        ingestion_times = [
            datetime.fromisoformat(commit["ingested_at"]) for commit in commits
        ]
        if previous_delivery and min(ingestion_times) <= datetime.fromisoformat(
            previous_delivery["span"][1]
        ):
            raise ValueError("the clock has to advance from one delivery to the next")
        delivery = {
            "last_batch": last_batch,
            "span": [
                min(ingestion_times).isoformat(),
                max(ingestion_times).isoformat(),
            ],
            "periods": sorted(
                {period for commit in commits for period in commit["partitions"]}
            ),
        }
        self._deliveries.write(number, delivery)

    def start_reports(self, interval: timedelta) -> Iterator[StreamingQuery]:
        files.make_folder(self.warehouse.spark, self._deliveries.folder)
        delivery_stream = self.warehouse.spark.readStream.text(self._deliveries.folder)
        yield for_each_batch(
            delivery_stream,
            self.warehouse.progress(REFRESH_LOG),
            lambda *_: self.refresh(),
            interval,
        )

    def refresh(self) -> None:
        """Refresh the reports for every closed delivery that is not yet in the refresh log."""
        for number in range(self.log.table.next_batch(), self._deliveries.count()):
            with scratch_scope():
                self._refresh(number, self._deliveries.read(number))

    def _refresh(self, number: int, delivery: dict) -> None:
        start, end = map(datetime.fromisoformat, delivery["span"])

        def refresh_branch(branch: Branch) -> None:
            silver, gold = branch
            silver_df = silver.table.read_folders(delivery["periods"])
            gold.apply(
                silver_df.where(F.col("ingestion_timestamp").between(start, end)),
                number,
            )

        run_concurrently(self.warehouse.spark, refresh_branch, self.branches())
        self.log.complete(number, start)

    def _follow_bronze(self, with_reports: bool) -> int:
        late_count = super()._follow_bronze(with_reports=False)
        self.close_delivery(self.ingest.last_batch)
        if with_reports:
            self.refresh()
        return late_count

"""Orchestration of the five streams from landing files to reports, as a one-off run or continuously."""

import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.rules import Rule
from skyledger.session import run_concurrently
from skyledger.sources import files
from skyledger.sources.appending import AppendTable
from skyledger.sources.landing import small_file_settings
from skyledger.streaming.bronze import BronzeIngest
from skyledger.streaming.gold import AlertReport, ReadingReports
from skyledger.streaming.runner import await_query
from skyledger.streaming.silver import SilverStream, curated_stream, quarantine_stream

Branch = tuple[SilverStream, AlertReport | ReadingReports]

_POLL_SECONDS = 0.2


class Flow:
    """A pipeline where each stream reads its upstream table with its own checkpoint, so it can stop at any point."""

    def __init__(
        self,
        ingest: BronzeIngest,
        extra_rules: Sequence[Rule],
        watermark_delay: timedelta,
    ):
        self.ingest = ingest
        self.warehouse = ingest.warehouse
        self.intake = ingest.intake
        self._extra_rules = extra_rules
        self._watermark_delay = watermark_delay
        self.alerts, self.reports = AlertReport(self.warehouse), ReadingReports(
            self.warehouse, self.intake
        )
        self.adopt_fields()

    def adopt_fields(self) -> None:
        """Redefine the silver streams with the current bronze schema."""
        self.silver_fields, rules = self.ingest.fields, self._extra_rules
        self.quarantine = quarantine_stream(
            self.warehouse, self.ingest.stream(), rules, self.intake
        )
        self.curated = curated_stream(
            self.warehouse,
            self.ingest.stream(),
            rules,
            self._watermark_delay,
            self.intake,
        )

    def layers(self) -> dict[str, AppendTable]:
        return {
            "bronze": self.ingest.table,
            "quarantine": self.quarantine.table,
            "curated": self.curated.table,
        }

    def branches(self) -> list[Branch]:
        return [(self.quarantine, self.alerts), (self.curated, self.reports)]

    def catch_up(self, with_reports: bool) -> int:
        """Bring every table level with the landing folder, and return how many rows were dropped as late."""
        self.ingest.run_once()
        if self.ingest.fields != self.silver_fields:
            self.adopt_fields()
        return (
            self.settle() if with_reports else self._follow_bronze(with_reports=False)
        )

    def settle(self) -> int:
        """Sync silver and gold with bronze unless marked up to date, and return the number of late rows dropped."""
        marker_path = self.warehouse.progress(
            f"settled/{self.ingest.table.next_batch()}"
        )
        if self.ingest.last_batch < 0 or files.exists(
            self.warehouse.spark, marker_path
        ):
            return 0
        late_count = self._follow_bronze(with_reports=True)
        files.write_text(self.warehouse.spark, marker_path)
        return late_count

    def start_reports(self, interval: timedelta) -> Iterator[StreamingQuery]:
        for silver, gold in self.branches():
            yield gold.start(silver.stream(), interval)

    def close_delivery(self, last_batch: int) -> None:
        """Hook called once silver has processed bronze through `last_batch`. A no-op for streaming reports."""

    def _follow_bronze(self, with_reports: bool) -> int:
        def run_branch(branch: Branch) -> int:
            silver, gold = branch
            late_count = silver.catch_up()
            if with_reports:
                await_query(gold.start(silver.stream()))
            return late_count

        return sum(run_concurrently(self.warehouse.spark, run_branch, self.branches()))


class RunningFlow:
    """Runs a flow's streams continuously and concurrently behind a `StreamingQuery`-like interface."""

    def __init__(self, flow: Flow, interval: timedelta, with_reports: bool):
        self._flow, self._interval = flow, interval
        # Held while restarting the silver queries or recording their dropped-row counts.
        self._lock = threading.RLock()
        self._ingest = []
        self._silver = []
        self._gold = []
        self._settings = ExitStack()
        self._settings.enter_context(small_file_settings(flow.warehouse.spark))
        try:
            self._start_silver()
            for query in flow.start_reports(interval) if with_reports else []:
                self._gold.append(query)
            self._ingest.append(flow.ingest.start(interval, self._before_new_rows))
        except BaseException:
            self.stop()
            raise

    @property
    def queries(self) -> list[StreamingQuery]:
        """The running queries, from upstream to downstream."""
        with self._lock:
            return [*self._ingest, *self._silver, *self._gold]

    @property
    def isActive(self) -> bool:
        with self._lock:
            return all(query.isActive for query in self.queries)

    def exception(self) -> Exception | None:
        return next(filter(None, (query.exception() for query in self.queries)), None)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for any query to terminate, then stop the others and raise any query failure.

        Return False if `timeout` seconds elapse first.
        """
        start_time = time.monotonic()
        while self.isActive:
            if timeout is not None and time.monotonic() - start_time > timeout:
                return False
            time.sleep(_POLL_SECONDS)
        failure = self.exception()
        self.stop()
        if failure:
            raise failure
        return True

    def close_delivery(self) -> None:
        """Block until all available input reaches silver, without waiting for reports. Raise any query failure."""
        self._ingest[0].processAllAvailable()
        with self._lock:
            last_batch = self._flow.ingest.last_batch
            for query in self._silver:
                query.processAllAvailable()
            if self.isActive:
                self._flow.close_delivery(last_batch)
        self._record_losses()
        if failure := self.exception():
            raise failure

    def processAllAvailable(self) -> None:
        """Block until all available input has reached every table."""
        self.close_delivery()
        for query in self._gold:
            query.processAllAvailable()

    def stop(self) -> None:
        with self._settings:
            # Stop ingestion first, because it may be restarting the silver queries.
            for query in self._ingest:
                query.stop()
            for query in self.queries:
                query.stop()
        self._record_losses()

    def _start_silver(self) -> None:
        self._silver = []
        for silver, _ in self._flow.branches():
            self._silver.append(silver.start(self._interval))

    def _record_losses(self) -> None:
        with self._lock:
            for (silver, _), query in zip(
                self._flow.branches(), self._silver, strict=False
            ):
                silver.record_losses(query)

    def _before_new_rows(self) -> None:
        # Use a separate thread: stopping the query interrupts this one, which could leave an orphaned query running.
        run_concurrently(self._flow.warehouse.spark, RunningFlow._follow_fields, [self])

    def _follow_fields(self) -> None:
        """Restart the silver queries when bronze gains columns, because a running stream's schema is fixed."""
        with self._lock:
            schema_changed = self._flow.ingest.fields != self._flow.silver_fields
            for query in self._silver if schema_changed else []:
                query.stop()
            self._record_losses()
            if schema_changed:
                self._flow.adopt_fields()
                self._start_silver()

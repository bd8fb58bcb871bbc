"""Tests that streams produce the same tables regardless of input batching or when failures occur."""

import hashlib
import random
import threading
import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.plans import silver
from skyledger.plans.catalog import sql_statements
from skyledger.session import overridden
from skyledger.sources.dataset import read_table, stream_folder
from skyledger.streaming import silver as silver_streams
from skyledger.streaming.alarms import BatteryAlarms
from skyledger.streaming.ledger import LateAcceptingCuration, RollingLedger
from skyledger.streaming.retransmits import RetransmitMatches, union_live_and_resent
from skyledger.streaming.runner import for_each_batch
from skyledger.streaming.sessions import ContactSessions, SilenceAlerts
from skyledger.streaming.silver import (
    STATE_PARTITIONS_SETTING,
    curated_stream,
    late_row_log,
    quarantine_stream,
)
from skyledger.streaming.upserts import BUCKETS_SETTING, LatestState, LiveVolume
from skyledger.streaming.windows import PlaneHealth, QuarantineRate, SlidingSignal
from skyledger.telemetry import BRONZE_SCHEMA, LINEAGE, PAYLOAD
from tests.awkward_fleet import SCHEMAS, START, bronze_row
from tests.support import (
    assert_same_rows,
    create_bronze_df,
    crash_after,
    get_parquet_mtimes,
    query,
    collect_as_dicts,
    run_sql,
    collect_as_tuples,
)


class StreamInputDir:
    """A streaming source directory that receives bronze rows as Parquet files."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = stream_folder(spark, str(folder), BRONZE_SCHEMA)

    def deliver(self, rows: list[dict]) -> None:
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS["bronze_telemetry"]))
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path / "inbox")


def _make_bronze_row_at(minute: float, **changes) -> dict:
    return bronze_row(START + timedelta(minutes=minute), **changes)


def _make_out_of_order_batches(
    data_dir: str, table_name: str = "bronze_telemetry"
) -> list[list[dict]]:
    """Split a table into two batches by ingestion time, delaying about 10% of the rows to a third batch."""
    rng = random.Random(2)
    rows = (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by("ingestion_timestamp")
        .to_pylist()
    )
    batches = [[], [], []]
    for i, row in enumerate(rows):
        batches[2 if rng.random() < 0.1 else 2 * i // len(rows)].append(row)
    return batches


LIVE_TABLES = {
    "stream_quarantine_rate": QuarantineRate,
    "stream_signal_sliding": SlidingSignal,
    "stream_plane_health": PlaneHealth,
    "stream_contact_sessions": ContactSessions,
    "stream_silence_alerts": SilenceAlerts,
    "stream_health_alerts": BatteryAlarms,
    "stream_latest_state": LatestState,
}


@pytest.mark.parametrize("job", LIVE_TABLES)
def test_live_tables_handle_out_of_order_data_restarts_and_batch_retries(
    spark, awkward_dir, warehouse, inbox, job
):
    table_cls = LIVE_TABLES[job]
    extra_args = (
        [read_table(spark, awkward_dir, "satellites")]
        if table_cls is PlaneHealth
        else []
    )
    for batch_index, batch in enumerate(_make_out_of_order_batches(awkward_dir)):
        inbox.deliver(batch)
        if batch_index == 1:
            with crash_after(table_cls, "apply"):
                table_cls(warehouse, *extra_args).catch_up(inbox.stream)
        result_df = table_cls(warehouse, *extra_args).catch_up(inbox.stream)
    assert_same_rows(result_df, run_sql(awkward_dir, sql_statements()[job]))


def test_retransmits_match_regardless_of_arrival_order(
    spark, awkward_dir, warehouse, inbox, tmp_path
):
    retransmit_input = StreamInputDir(spark, tmp_path / "resent")
    deliveries = zip(
        _make_out_of_order_batches(awkward_dir),
        reversed(_make_out_of_order_batches(awkward_dir, "station_retransmits")),
        strict=True,
    )
    for live_rows, retransmit_rows in deliveries:
        inbox.deliver(live_rows)
        retransmit_input.deliver(retransmit_rows)
        matches_df = RetransmitMatches(warehouse).catch_up(
            union_live_and_resent(inbox.stream, retransmit_input.stream)
        )
    assert_same_rows(
        matches_df, run_sql(awkward_dir, sql_statements()["stream_retransmit_match"])
    )


def test_silence_alert_opens_on_timeout_and_closes_when_telemetry_resumes(
    spark, warehouse
):
    alerts = SilenceAlerts(warehouse)
    alerts.apply(
        create_bronze_df(
            spark, [_make_bronze_row_at(0), _make_bronze_row_at(11, satellite_id=" ")]
        ),
        0,
    )
    assert collect_as_tuples(alerts.read()) == [
        ("SAT-1", START, START + timedelta(minutes=10), None)
    ]
    alerts.apply(create_bronze_df(spark, [_make_bronze_row_at(15)]), 1)
    assert collect_as_tuples(alerts.read().select("resumed_at")) == [
        (START + timedelta(minutes=15),)
    ]


def test_late_reading_retracts_invalidated_alarm(spark, warehouse):
    alarms = BatteryAlarms(warehouse)
    alarms.apply(create_bronze_df(spark, [_make_bronze_row_at(200, volts=24.0)]), 0)
    assert collect_as_tuples(alarms.read().select("action")) == [("RAISED",)]
    alarms.apply(create_bronze_df(spark, [_make_bronze_row_at(0, volts=40.0)]), 1)
    assert alarms.read().isEmpty()


def test_backfill_reads_only_hours_within_window_frame(spark, warehouse):
    ledger = RollingLedger(warehouse, "readings")
    ledger.admit(
        create_bronze_df(
            spark, [_make_bronze_row_at(30 + 2 * step) for step in range(300)]
        ),
        0,
    )
    ledger.admit(create_bronze_df(spark, [_make_bronze_row_at(271)]), 1)
    hours_df, readings_df = ledger.around(1, to_the_end=False)
    # At 30 readings per hour, the window frame extends two hours in each direction.
    assert (hours_df.count(), readings_df.count()) == (3, 5 * 30 + 1)


def test_live_volume_counts_redelivered_rows_once(spark, warehouse):
    volume = LiveVolume(warehouse)
    for batch_id, rows in [
        (0, [_make_bronze_row_at(0)]),
        (1, [_make_bronze_row_at(0), _make_bronze_row_at(1)]),
        (1, [_make_bronze_row_at(0), _make_bronze_row_at(1)]),
    ]:
        volume.apply(create_bronze_df(spark, rows), batch_id)
    assert collect_as_tuples(volume.read().select("record_count")) == [(2,)]


# Event times for four deliveries, in minutes from START. The watermarks before each are none, -5, 30 and 30.
DELIVERIES = [[0, 0, 5], [0, -2, 40], [0, 10, 30, 31], [11, 31, 41]]


def _collect_event_minutes(df) -> list[float]:
    return sorted(
        (row["event_ts"] - START) / timedelta(minutes=1) for row in collect_as_dicts(df)
    )


def test_rows_at_or_before_watermark_are_dropped_and_counted(warehouse, inbox):
    late_counts = []
    for minutes in DELIVERIES:
        inbox.deliver(
            [*map(_make_bronze_row_at, minutes), _make_bronze_row_at(999, volts=None)]
        )
        stream = curated_stream(warehouse, inbox.stream)
        late_counts.append(stream.catch_up())
    assert late_counts == [0, 0, 3, 1]
    assert _collect_event_minutes(stream.table.read()) == [-2, 0, 5, 31, 40, 41]


@pytest.mark.parametrize("spread_floods", [False, True])
def test_all_late_duplicates_are_counted_and_logged(
    spark, warehouse, inbox, monkeypatch, spread_floods
):
    monkeypatch.setattr(silver_streams, "_FEW_PARTITIONS", 2 if spread_floods else 3)
    with overridden(spark, {STATE_PARTITIONS_SETTING: "3"}):
        stream = curated_stream(warehouse, inbox.stream)
    original_conf = spark.conf.getAll
    for minutes in ([40] * 500, [0] * 500 + [40] * 500 + [41]):
        inbox.deliver([*map(_make_bronze_row_at, minutes)])
        stream.catch_up()
    assert collect_as_tuples(
        late_row_log(warehouse).orderBy("batch_id").select("late_rows")
    ) == [(0,), (500,)]
    assert _collect_event_minutes(stream.table.read()) == [40, 41]
    assert spark.conf.getAll == original_conf
    offset_log = Path(
        warehouse.progress("telemetry_curated").removeprefix("file:"), "offsets", "0"
    ).read_text()
    assert (
        "RocksDBStateStoreProvider" in offset_log
        and '"spark.sql.shuffle.partitions":"3"' in offset_log
    )


def test_hot_key_deduplication_uses_salting_without_python_udfs(
    spark, warehouse, inbox, monkeypatch, capsys
):
    monkeypatch.setattr(silver_streams, "_FEW_PARTITIONS", 1)
    for _ in range(4):
        inbox.deliver([_make_bronze_row_at(0)] * 100)
    streaming_query = curated_stream(warehouse, inbox.stream).start()
    streaming_query.awaitTermination()
    final_updates, salted_updates = (
        op.numRowsUpdated for op in streaming_query.recentProgress[0].stateOperators
    )
    assert final_updates == 1 < salted_updates
    streaming_query.explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan and "Arrow" not in plan and "Python" not in plan


def test_watermark_applies_to_pre_epoch_timestamps(warehouse, inbox):
    for year, expected_late_count in [(1960, 0), (1950, 1)]:
        inbox.deliver(
            [_make_bronze_row_at(0, event_timestamp=f"{year}-01-01T00:00:00Z")]
        )
        assert curated_stream(warehouse, inbox.stream).catch_up() == expected_late_count


def test_output_is_partitioned_by_event_hour_not_batch(spark, warehouse):
    curation = LateAcceptingCuration(warehouse)
    for batch_id in range(8):
        curation.apply(
            create_bronze_df(spark, [_make_bronze_row_at(12 * batch_id)]), batch_id
        )
    assert (
        len(curation.table.partitions()),
        curation.table.notes.count(),
        curation.read().count(),
    ) == (2, 8, 8)


def test_small_upsert_leaves_most_buckets_unchanged(spark, warehouse):
    with overridden(spark, {BUCKETS_SETTING: "40"}):
        LatestState(warehouse).apply(
            create_bronze_df(
                spark,
                [_make_bronze_row_at(0, satellite_id=f"SAT-{n}") for n in range(300)],
            ),
            0,
        )
    state = LatestState(warehouse)
    mtimes_before = get_parquet_mtimes(state.table.folder)
    state.apply(
        create_bronze_df(
            spark,
            [_make_bronze_row_at(n, satellite_id=f"SAT-{n % 4}") for n in range(100)],
        ),
        1,
    )
    assert (
        len(mtimes_before.items() & get_parquet_mtimes(state.table.folder).items())
        >= 35
    )
    assert state.read().count() == 300


def test_late_accepting_curation_retains_and_flags_late_rows(warehouse, inbox):
    for minutes in DELIVERIES:
        inbox.deliver([*map(_make_bronze_row_at, minutes)])
        with crash_after(LateAcceptingCuration, "apply"):
            LateAcceptingCuration(warehouse).catch_up(inbox.stream)
        curated_df = LateAcceptingCuration(warehouse).catch_up(inbox.stream)
    assert _collect_event_minutes(curated_df.where("NOT is_late")) == [
        -2,
        0,
        5,
        31,
        40,
        41,
    ]
    assert _collect_event_minutes(curated_df.where("is_late")) == [0, 10, 11, 30]


def test_stopping_query_mid_batch_is_not_a_failure(spark, inbox, tmp_path):
    batch_started = threading.Event()

    def run_until_cancelled(*_) -> None:
        batch_started.set()
        spark.range(2**60).agg(F.max(F.xxhash64("id"))).collect()

    inbox.deliver([_make_bronze_row_at(0)])
    streaming_query = for_each_batch(
        inbox.stream, str(tmp_path / "checkpoint"), run_until_cancelled
    )
    assert batch_started.wait(60)
    while not spark.sparkContext.statusTracker().getActiveJobsIds():
        time.sleep(0.05)
    streaming_query.stop()
    assert streaming_query.exception() is None


def test_quarantine_resumes_without_reprocessing_and_accepts_late_rows(
    warehouse, inbox
):
    for minute in (500, 0):
        inbox.deliver(
            [
                _make_bronze_row_at(minute),
                _make_bronze_row_at(minute, volts=None),
                _make_bronze_row_at(minute, volts=None),
            ]
        )
        stream = quarantine_stream(warehouse, inbox.stream)
        stream.catch_up()
    assert stream.table.read().count() == 4


def test_quarantine_contains_exactly_the_invalid_rows(spark, awkward_dir):
    quarantine_df = silver.telemetry_quarantine(spark, awkward_dir).dropna(
        subset=["raw_payload", "quarantine_timestamp"]
    )
    expected = query(
        awkward_dir,
        "SELECT payload.*, ingestion_timestamp, _source_file, error_code FROM invalid_rows",
    )
    assert_same_rows(quarantine_df.select(*PAYLOAD, *LINEAGE, "error_code"), expected)


def test_backlog_is_curated_without_data_loss_including_pre_epoch_rows(
    spark, awkward_dir
):
    curated_df = silver.telemetry_curated(spark, awkward_dir)
    expected = query(awkward_dir, "SELECT payload.*, event_ts FROM readings")
    assert_same_rows(curated_df.select(*PAYLOAD, "event_ts"), expected)
    hash_input = "SAT-1||1969-01-01T00:00:00+00:00||POWER||GS-ARVENNOC||{30.5, -70.0}"
    assert (
        hashlib.sha256(hash_input.encode()).hexdigest(),
        START,
    ) in collect_as_tuples(curated_df.select("record_hash", LINEAGE[0]))

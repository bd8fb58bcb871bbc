"""Tests that replay restores recorded lines in a single pass but lands files one delivery at a time."""

from unittest import mock

import pytest

from skyledger.functions.times import HOUR
from skyledger.sources import replay
from tests.awkward_fleet import START

_RAW_LINE_SCHEMA = (
    "file_path string, line_no long, landed_at timestamp, raw_line string"
)


def test_replay_restores_in_single_pass_and_lands_deliveries_on_schedule(
    spark, landing
):
    first_hour = START.replace(minute=0)
    rows = [
        ("a.json", 2, first_hour + HOUR, "two"),
        ("a.json", 1, first_hour, "one"),
        ("gs/b.json", 1, first_hour + HOUR, "three"),
    ]
    lines_df = spark.createDataFrame(rows, _RAW_LINE_SCHEMA)
    clock = replay.ReplayClock()
    snapshots = []
    with mock.patch.object(
        replay, "file_contents", wraps=replay.file_contents
    ) as file_contents_spy:
        for delivery_start in replay.land_files_at_once(
            lines_df, str(landing), HOUR, clock
        ):
            assert clock() == delivery_start
            snapshots.append(
                (
                    delivery_start,
                    sorted(path.read_text() for path in landing.rglob("*.json")),
                )
            )
    assert snapshots == [
        (first_hour, ["one\ntwo\n"]),
        (first_hour + HOUR, ["one\ntwo\n", "three\n"]),
    ]
    assert file_contents_spy.call_count == 1


@pytest.mark.parametrize("path", ["/a.json", "gs/../../a.json"])
def test_replay_rejects_paths_outside_landing_dir(spark, landing, path):
    lines_df = spark.createDataFrame([(path, 1, START, "one")], _RAW_LINE_SCHEMA)
    with pytest.raises(Exception, match="points outside"):
        next(replay.land_files_at_once(lines_df, str(landing), HOUR))

"""Test point-in-time blocklist matching of URL captures. All hosts are fictional."""

import random
from datetime import UTC, date, datetime, timedelta

from skyledger.llm.urls import flag_blocked_captures, build_validity_intervals
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support import assert_same_rows, collect_as_dicts

ENTRIES = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES = "url string, fetched_at timestamp"


def date_at(days: int) -> date:
    return date(2024, 1, 1) + timedelta(days)


def timestamp_at(days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days)


def create_entries_df(spark, rows):
    return spark.createDataFrame(rows, ENTRIES)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Bad.example", "block", date_at(0), None),
        ("a", "*.bad.example.", "remove", date_at(5), None),
        ("a", "bad.example", "allow", date_at(7), None),
        ("a", "https://bad.example/", " BLOCK", date_at(7), date_at(8)),
        ("a", "bad.example", "block", date_at(7), date_at(9)),
        *[("b", "bad.example", "block", date_at(3), None)] * 2,
        ("b", "stale.example", "block", date_at(3), date_at(3)),
        ("b", None, "block", date_at(0), None),
        ("b", "x.example", None, date_at(0), None),
        ("b", "x.example", "block", None, None),
    ]
    expected = [
        ("a", date_at(0), date_at(5)),
        ("a", date_at(7), date_at(9)),
        ("b", date_at(3), None),
    ]
    actual_df = build_validity_intervals(create_entries_df(spark, entries))
    assert_same_rows(
        actual_df,
        [(name, "bad.example", "block", *interval) for name, *interval in expected],
    )


def test_url_normalisation_boundaries_and_rule_precedence(spark):
    entries = [
        ("a", "bad.example", "block", date_at(1), date_at(5)),
        ("b", "bad.example/my blog", "allow", date_at(2), None),
    ]
    entries.append(("a", "forum.example/?thread=7", "block", date_at(0), None))
    cases = [
        ("http://forum.example?thread=7#last", timestamp_at(3), True),
        ("http://forum.example/?thread=70", timestamp_at(3), False),
        ("http://forum.example/", timestamp_at(3), False),
        ("http://bad.example", timestamp_at(1), True),
        ("http://bad.example", timestamp_at(1) - timedelta(microseconds=1), False),
        ("http://bad.example", timestamp_at(5) - timedelta(microseconds=1), True),
        ("http://bad.example", timestamp_at(5), False),
        *[(" HTTPS://me:pw@WWW.Bad.Example.:8080/x?q=1#top", timestamp_at(3), True)]
        * 2,
        ("bad.example:80/%zz", timestamp_at(3), True),
        ("http://notbad.example/", timestamp_at(3), False),
        ("http://bad.example.org/", timestamp_at(3), False),
        ("http://bad.example@good.example/", timestamp_at(3), False),
        ("http://good.example/?next=http://bad.example", timestamp_at(3), False),
        ("http://bad.example//my%20blog/post", timestamp_at(3), False),
        ("http://bad.example/my%20blog/post", timestamp_at(1), True),
        ("http://bad.example/my%20blogs", timestamp_at(3), True),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, timestamp_at(3), True),
        ("http://[::1]/", timestamp_at(3), False),
        ("http://bad.example", None, False),
        ("", timestamp_at(3), False),
        (None, timestamp_at(3), False),
    ]
    actual = collect_as_dicts(
        flag_blocked_captures(
            table(spark, [case[:2] for case in cases], CAPTURES),
            create_entries_df(spark, entries),
        )
    )
    assert_same_rows(
        [(row["url"], row["fetched_at"], row["blocked"]) for row in actual], cases
    )
    assert_extra_columns_preserved(actual)


def test_blocked_flags_match_point_in_time_reference(spark, as_if_huge):
    rng = random.Random(4)
    patterns = [
        "a.example",
        "a.example/p",
        "a.example/p/q",
        "w.a.example",
        "b.example/p",
    ]
    actions = ["block", "allow", "remove"]
    entries = [
        (
            name,
            pattern,
            rng.choice(actions),
            date_at(start),
            rng.choice([None, date_at(start + 4)]),
        )
        for name in "xy"
        for pattern in patterns
        for start in sorted(rng.sample(range(40), 5))
    ]
    hosts = ["a.example", "w.a.example", "w.a.example", "b.example"]
    paths = ["", "/p", "/p/q/r", "/pq"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), timestamp_at(rng.uniform(-2, 45)))
        for _ in range(1500)
    ]

    def evaluate_rules(host: str, path: str, fetched_at: datetime) -> tuple:
        latest_entries = {
            entry[:2]: entry for entry in entries if entry[3] <= fetched_at.date()
        }
        matching_rules = [
            (patterns.index(pattern), action == "block", name, pattern)
            for name, pattern, action, _, expiry in latest_entries.values()
            if action != "remove"
            and fetched_at.date() < (expiry or date.max)
            and f".{pattern}/" in f".{host}{path}/"
        ]
        return max(matching_rules)[1:] if matching_rules else (False, None, None)

    captures_df = table(
        spark,
        [(f"https://{host}{path}", fetched_at) for host, path, fetched_at in captures],
        CAPTURES,
    )
    flagged_df = flag_blocked_captures(captures_df, create_entries_df(spark, entries))
    actual_df = flagged_df.select(
        "fetched_at", "blocked", "matched_list", "matched_pattern"
    )
    assert_same_rows(
        actual_df, [(capture[2], *evaluate_rules(*capture)) for capture in captures]
    )


def test_handles_empty_input(spark):
    captures_df = table(spark, [("http://a.example", timestamp_at(1))], CAPTURES)
    assert [
        row.blocked
        for row in flag_blocked_captures(
            captures_df, create_entries_df(spark, [])
        ).collect()
    ] == [False]
    assert flag_blocked_captures(
        captures_df.limit(0),
        create_entries_df(spark, [("a", "a.example", "block", date_at(0), None)]),
    ).isEmpty()

"""Point-in-time URL filtering: each capture is matched against the list entries active on its fetch date.

A list is a log of dated entries with the columns `list_name`, `pattern`, `action`, `listed_on` and
`expires_on`. A pattern is a domain with an optional path, and also matches subdomains and subpaths; a
pattern with a query string matches only that query. The action is `block`, `allow`, or `remove`, which ends
the previous entry. Dates are in UTC.

Captures are deduplicated by normalised URL and day before joining, so the work per pattern is bounded by
the number of days, regardless of how many captures it matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.llm.frames import join_lookup, quoted_col
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import stage

# Scheme, user and port are optional; the capture groups are host, path and query.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*)?(\?[^#]+)?"
# Ordered from least to most strict.
_ACTIONS = ("remove", "allow", "block")


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading wildcard or surrounding dots, or an empty string if missing."""
    return F.btrim(
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)),
        F.lit("*."),
    )


def normalise_url(url: Column) -> Column:
    """Return the host and decoded path without repeated or trailing slashes, with any query as a final segment."""
    path, query = (
        F.regexp_extract(F.coalesce(F.rtrim(url), F.lit("")), _URL_PATTERN, group)
        for group in (2, 3)
    )
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    full_path = F.concat(
        decoded_path, F.lit("/"), F.replace(query, F.lit("/"), F.lit("%2F"))
    )
    return F.concat(
        extract_host(url), F.rtrim(F.regexp_replace(full_path, "/+", "/"), F.lit("/"))
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to half-open intervals [`valid_from`, `valid_until`), where a null end is unbounded.

    An entry is valid until it expires or a later one for the same list and pattern supersedes it. Same-day ties go
    to the strictest action, then the latest expiry. Entries without a host, date or known action are dropped.
    """
    valid_entries = entries.select(
        "list_name",
        normalise_url(F.col("pattern")).alias("pattern"),
        F.col("listed_on").try_cast("date").alias("valid_from"),
        F.col("expires_on").try_cast("date").alias("expires_on"),
        F.lower(F.trim("action")).alias("action"),
    ).where(
        F.col("pattern").rlike("^[^/]")
        & F.col("valid_from").isNotNull()
        & F.col("action").isin(*_ACTIONS)
    )
    precedence = F.struct(
        _get_action_priority(), F.col("expires_on").isNull(), "expires_on", "action"
    )
    daily_entries = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
        F.max(precedence).alias("entry")
    )
    superseded_on = F.lead("valid_from").over(
        Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    )
    valid_until = F.least(superseded_on, F.col("entry.expires_on")).alias("valid_until")
    intervals = daily_entries.select(
        "list_name", "pattern", "entry.action", "valid_from", valid_until
    )
    return intervals.where(
        (F.col("action") != "remove") & _is_valid_on(F.col("valid_from"))
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add `blocked`, and the best matching entry as `matched_list`, `matched_pattern` and `listed_since`.

    Active entries are ranked by longest domain, then longest path, then `block` over `allow`, then list name
    descending. Captures with no match, host or fetch time are not blocked. Returns one row per input row, and
    result columns overwrite input columns of the same name.
    """
    intervals = stage(build_validity_intervals(entries))
    join_keys = {
        "address": normalise_url(quoted_col(url_col)),
        "day": utc_date(quoted_col(fetched_at_col)),
    }
    url_days = captures.select(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).distinct()
    patterns = intervals.select("pattern").distinct()
    candidates = stage(
        lookup_join(
            _generate_candidate_patterns(url_days, intervals),
            patterns,
            ["pattern"],
            "left_semi",
        )
    )

    active_entries = (
        candidates.select("pattern", "day")
        .distinct()
        .join(intervals, "pattern")
        .where(_is_valid_on(F.col("day")))
    )
    strictest_entry = F.max(
        F.struct(_get_action_priority(), "list_name", "action", "valid_from")
    ).alias("entry")
    effective_entries = stage(
        active_entries.groupBy("pattern", "day").agg(strictest_entry)
    )
    best_match = F.max(F.struct("labels", "depth", "pattern", "entry")).alias(
        "deciding"
    )
    matches = (
        lookup_join(candidates, effective_entries, ["pattern", "day"])
        .groupBy(*join_keys)
        .agg(best_match)
    )
    matches = matches.select(
        *join_keys,
        (F.col("deciding.entry.action") == "block").alias("blocked"),
        F.col("deciding.entry.list_name").alias("matched_list"),
        F.col("deciding.pattern").alias("matched_pattern"),
        F.col("deciding.entry.valid_from").alias("listed_since"),
    )
    return join_lookup(captures, join_keys, stage(matches)).withColumn(
        "blocked", F.coalesce("blocked", F.lit(False))
    )


def _get_action_priority() -> Column:
    return F.array_position(F.lit(list(_ACTIONS)), F.col("action"))


def _is_valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (
        F.col("valid_until").isNull() | (day < F.col("valid_until"))
    )


def _split_host_and_path(url_col: str) -> tuple[Column, Column]:
    segments = F.split(url_col, "/")
    return F.split(segments[0], r"\."), F.slice(segments, 2, F.size(segments))


def _generate_candidate_patterns(
    url_days: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Generate the patterns matching each URL, limited to domain label counts and path depths found in the lists."""
    labels, segments = _split_host_and_path("pattern")
    label_counts, depths = intervals.agg(
        F.collect_set(F.size(labels)), F.collect_set(F.size(segments))
    ).first()
    labels, segments = _split_host_and_path("address")

    def explode_valid_sizes(sizes: list[int], parts: Column) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(sizes)).cast("array<int>"),
                lambda size: size <= F.size(parts),
            )
        )

    candidates = url_days.withColumn(
        "labels", explode_valid_sizes(label_counts, labels)
    )
    candidates = candidates.withColumn("depth", explode_valid_sizes(depths, segments))
    domain = F.array_join(F.slice(labels, -F.col("labels"), F.col("labels")), ".")
    return candidates.withColumn(
        "pattern", F.concat_ws("/", domain, F.slice(segments, 1, F.col("depth")))
    )

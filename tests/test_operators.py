"""Tests that skew-safe operators match their plain equivalents and respect their size limits."""

import random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import series as series_module
from skyledger.operators.bloom import build_filter, probe_filter
from skyledger.operators.components import connected_components
from skyledger.operators.joins import (
    distinct_values,
    fits_broadcast,
    join_nulls_equal,
    lookup_join,
    repeat_rows,
)
from skyledger.operators.series import (
    SLICE_ROWS_SETTING,
    Series,
    max_aggregate,
    lowest,
    total,
)
from skyledger.session import overridden
from skyledger.sources.scratch import stage
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 900 skewed rows: about a third with key 0, a third with a null key, and the rest in small groups."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, None, rng.randrange(1, 80)]),
            i,
            rng.choice([None, rng.randrange(100)]),
        )
        for i in range(900)
    ]
    return stage(spark.createDataFrame(rows, "key int, at int, value long"))


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [2, 100])
def test_sliced_series_matches_plain_window(spark, skewed, keys, slice_rows):
    def build_rolling_sum(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-7, 0))}

    with overridden(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        series = Series.of(skewed, keys, ["at"])
    # The filter empties entire slices, so the lookback must span them.
    predicate = ~F.col("at").between(200, 600)
    aggregated = (
        series.where(predicate)
        .look_back(7, build_rolling_sum)
        .running({"sum": total("value")})
    )
    aggregated = aggregated.running(
        {"max": max_aggregate("value")}, after={"min": lowest("value")}, inclusive=False
    )

    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = skewed.where(predicate).select(
        "*",
        build_rolling_sum(window)["recent"],
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert series.is_sliced
    assert_same_rows(aggregated.rows, expected_df)


def _get_max_window_size(series: Series) -> int:
    numbered = series.look_back(
        1, lambda window: {"position": F.row_number().over(window)}
    )
    return numbered.rows.agg(F.max("position")).first()[0]


def test_hot_key_is_split_across_window_partitions(spark):
    df = spark.range(600_000).withColumn(
        "key", F.when(F.col("id") < 400_000, -1).otherwise(F.col("id"))
    )
    assert _get_max_window_size(Series.of(df, ["key"], ["id"])) < 80_000


def test_slice_size_grows_when_slice_count_is_capped(spark):
    with mock.patch.object(series_module, "_MAX_CUTS", 4):
        series = Series.of(spark.range(600_000), [], ["id"])
    assert 100_000 < _get_max_window_size(series) < 250_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_slice_lookup_plans_and_runs_at_max_search_depth(spark, keys):
    df = stage(spark.range(40_000).withColumn("key", F.lit("hot")))
    with overridden(spark, {SLICE_ROWS_SETTING: "1"}):
        numbered_df = (
            Series.of(df, keys, ["id"]).running({"number": total(F.lit(1))}).rows
        )
    assert numbered_df.where("number = id + 1").count() == 40_000


def test_small_groups_are_not_sliced(skewed):
    assert not Series.of(skewed, ["key"], ["at"]).is_sliced


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    facts_df = skewed.withColumn("copy", F.explode(F.lit(list(range(5)))))
    lookup_df = spark.createDataFrame(
        [(None, "a"), (0, "b"), (0, "c"), (7, "d"), (500, "e")], "key int, label string"
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        join_nulls_equal(facts_df, lookup_df, ["key"], how),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_lookup_join_distributes_identical_rows_across_partitions(spark):
    facts_df = spark.range(0, 64_000, numPartitions=32).select(
        (F.col("id") < 0).alias("key")
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = lookup_join(
            facts_df, spark.createDataFrame([(False,)], "key boolean"), ["key"]
        )
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 16_000
        )


def test_broadcast_size_is_measured_uncompressed(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(1000).withColumn("text", F.repeat(F.lit("x"), 100_000))
    )


def test_distinct_values_over_limit_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5"):
        distinct_values(spark.range(6), "id", at_most=5)


def test_repeated_rows_are_numbered_across_blocks(spark):
    counts_df = spark.createDataFrame(
        [("a", 1), ("b", 10_000), ("c", 25_001)], "name string, times long"
    )
    stats_df = (
        repeat_rows(counts_df, "times")
        .groupBy("name")
        .agg(F.count_distinct("copy_no"), F.max("copy_no"))
    )
    assert_same_rows(
        stats_df, [("a", 1, 0), ("b", 10_000, 9_999), ("c", 25_001, 25_000)]
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(3)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(900, leaf) for leaf in range(500, 600)],
        (950, 951),
        (951, 950),
    ]
    roots_df = connected_components(
        spark.createDataFrame([*edges, (999, 999)], "one long, other long")
    )
    expected = [(node, 0) for node in range(1, 400)] + [
        (node, 500) for node in [*range(501, 600), 900]
    ]
    assert_same_rows(roots_df, [*expected, (951, 950)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter_df = stage(build_filter(spark.range(20_000), F.xxhash64("id"), 20_000))
    candidates_df = probe_filter(
        spark.range(40_000), F.xxhash64("id"), bloom_filter_df, "maybe"
    ).where("maybe")
    assert candidates_df.where("id < 20000").count() == 20_000
    assert candidates_df.where("id >= 20000").count() < 60
    assert bloom_filter_df.count() <= 20_000 / 32

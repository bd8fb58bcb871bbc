"""Skew-resistant ordered window computations.

A plain `Window.partitionBy(key)` sorts all rows of a key in a single task. `Series` first samples
the rows and uses that plain window if every key is small. Otherwise it range-partitions the large
keys into slices of consecutive rows, evaluates the window per slice, and supplies each slice with
the preceding rows or partial aggregates it needs from the others. Sampling determines only the
slice boundaries, so results are exact either way.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.values import evaluate_once
from skyledger.operators.joins import join_nulls_equal
from skyledger.sources.scratch import stage

SLICE_ROWS_SETTING = "spark.skyledger.sliceRows"
_SLICE_ROWS = 50_000
_SAMPLES_PER_SLICE = 64
# Beyond this many boundaries, slices grow instead. This bounds the size of every broadcast here.
_MAX_CUTS = 32_768

_SLICE = "_slice"
_LAST_SLICE = "_last_slice"


def slice_rows(rows: DataFrame) -> int:
    """Return the target slice size: the number of rows of one key to process in a single task."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_SLICE_ROWS)))


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate that ignores nulls and whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> PartialAggregate:
    return PartialAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def lowest(value: Column | str) -> PartialAggregate:
    return PartialAggregate(value, F.min, F.least)


def max_aggregate(value: Column | str) -> PartialAggregate:
    return PartialAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, ascending with nulls first."""

    _frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool
    _is_stored: bool = True

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Create a series from `rows`, which is scanned several times and so should be materialized.

        Rows that tie in `order` stay in one slice; add tiebreaker columns if ties can be numerous.
        """
        sliced_df = _with_slices(rows, keys, F.struct(*order))
        return cls(
            rows if sliced_df is None else sliced_df,
            tuple(keys),
            tuple(order),
            sliced_df is not None,
        )

    @property
    def rows(self) -> DataFrame:
        return self._frame.drop(_SLICE, _LAST_SLICE)

    def where(self, condition: Column) -> "Series":
        return replace(self, _frame=self._frame.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, _frame=self._frame.withColumns(columns))

    def then_by(self, column: str) -> "Series":
        """Append a tiebreaker column to the sort order."""
        return replace(self, order=(*self.order, column))

    def look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "Series":
        """Add window expressions that use the current row and at most `max_lag` preceding rows."""
        window_columns = build_columns(self._within_slice().orderBy(*self.order))
        if not self.is_sliced:
            return self._derived(self._frame.withColumns(window_columns))
        staged_df = self._stored()
        padded_df = staged_df.withColumn("_own", F.lit(True)).unionByName(
            self._lead_ins(staged_df, max_lag).withColumn("_own", F.lit(False))
        )
        return self._derived(
            padded_df.withColumns(window_columns).where("_own").drop("_own")
        )

    def with_previous(self, **columns: str) -> "Series":
        """Add lag columns with the previous row's values, or null for the first row of each key."""
        return self.look_back(
            1,
            lambda window: {
                name: F.lag(source).over(window) for name, source in columns.items()
            },
        )

    def running(
        self,
        before: Mapping[str, PartialAggregate] | None = None,
        after: Mapping[str, PartialAggregate] | None = None,
        inclusive: bool = True,
    ) -> "Series":
        """Add cumulative aggregates per key over the preceding (`before`) and following (`after`) rows.

        `inclusive` controls whether the current row is included. An aggregate over no rows is null.
        """
        agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
        agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]
        columns = {}
        for name, agg, direction in agg_specs:
            # Always use a growing window frame: Spark recomputes a shrinking one for every row.
            ordered_window = self._within_slice().orderBy(*map(direction, self.order))
            running_window = ordered_window.rowsBetween(
                Window.unboundedPreceding, 0 if inclusive else -1
            )
            columns[name] = agg.aggregate(agg.value).over(running_window)
        if not self.is_sliced:
            return self._derived(self._frame.withColumns(columns))
        staged_df = self._stored()
        carryover_df = F.broadcast(self._carried(staged_df, agg_specs))
        joined_df = join_nulls_equal(
            staged_df.withColumns(columns), carryover_df, [*self.keys, _SLICE], "left"
        )
        combined = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg, _ in agg_specs
        }
        return self._derived(
            joined_df.withColumns(combined).drop(
                *[f"_carried_{name}" for name in combined]
            )
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *([_SLICE] if self.is_sliced else []))

    def _derived(self, frame: DataFrame) -> "Series":
        return replace(self, _frame=frame, _is_stored=False)

    def _stored(self) -> DataFrame:
        return self._frame if self._is_stored else stage(self._frame)

    def _lead_ins(self, frame: DataFrame, max_lag: int) -> DataFrame:
        """Return copies of the `max_lag` rows preceding each slice, which may span several short slices."""
        reverse_row_number = F.row_number().over(
            self._within_slice().orderBy(*map(F.desc, self.order))
        )
        ranked_df = frame.where(F.col(_LAST_SLICE) > 0).withColumn(
            "_from_end", reverse_row_number
        )
        tail_window = Window.partitionBy(*self.keys).orderBy(
            _SLICE, F.desc("_from_end")
        )
        last_target_slice = F.coalesce(
            F.lead(_SLICE, max_lag).over(tail_window), F.col(_LAST_SLICE)
        )
        return (
            ranked_df.where(F.col("_from_end") <= max_lag)
            .withColumn("_until", last_target_slice)
            .where(F.col("_until") > F.col(_SLICE))
            .withColumn(_SLICE, F.explode(F.sequence(F.col(_SLICE) + 1, "_until")))
            .drop("_from_end", "_until")
        )

    def _carried(
        self,
        frame: DataFrame,
        agg_specs: Sequence[tuple[str, PartialAggregate, Callable]],
    ) -> DataFrame:
        """Return one row per slice of each sliced key, with aggregates over the preceding or following slices."""
        slice_aggs_df = (
            frame.where(F.col(_LAST_SLICE) > 0)
            .groupBy(*self.keys, _SLICE)
            .agg(*[agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs])
        )
        preceding_window = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover_columns = [
            agg.aggregate(name)
            .over(preceding_window.orderBy(direction(_SLICE)))
            .alias(f"_carried_{name}")
            for name, agg, direction in agg_specs
        ]
        return slice_aggs_df.select(*self.keys, _SLICE, *carryover_columns)


def _with_slices(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame | None:
    """Assign each row a slice index within its key, or return None if no key needs splitting."""
    slice_size = slice_rows(rows)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    sample_counts_df = (
        rows.sample(samples_per_slice / slice_size, seed=0).groupBy(*keys).count()
    )
    boundary_count = sample_counts_df.agg(
        F.sum(F.floor(F.col("count") / samples_per_slice))
    ).first()[0]
    if not boundary_count:
        return None

    downsample_ratio = min(1.0, _MAX_CUTS / boundary_count)
    positioned_df = rows.withColumn("_position", position)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    boundaries_df = stage(
        positioned_df.sample(downsample_ratio * samples_per_slice / slice_size, seed=0)
        .withColumn("_is_cut", F.pmod(row_number, F.lit(samples_per_slice)) == 0)
        .where("_is_cut")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )
    if keys:
        sliced_df = join_nulls_equal(
            positioned_df, F.broadcast(boundaries_df), keys, "left"
        )
    else:
        sliced_df = positioned_df.withColumn("_cuts", boundaries_df.scalar())

    # Binary search for the number of boundaries at or before the row, unrolled to stay in codegen.
    # Without `evaluate_once`, Catalyst may inline each step into the next and triple the expression every time.
    sliced_df = sliced_df.withColumns(
        {_SLICE: F.lit(0), _LAST_SLICE: F.zeroifnull(F.array_size("_cuts"))}
    )
    for bit in reversed(range(min(boundary_count, _MAX_CUTS).bit_length())):
        candidate = F.col(_SLICE) + 2**bit
        can_advance = F.get("_cuts", candidate - 1) <= F.col("_position")
        sliced_df = sliced_df.withColumn(
            _SLICE,
            evaluate_once(F.when(can_advance, candidate).otherwise(F.col(_SLICE))),
        )
    return sliced_df.drop("_position", "_cuts")

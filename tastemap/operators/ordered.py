"""Skew-aware window operations over ordered groups of any size.

A standard window sends all rows of a key to one task. Here, large groups are first range-partitioned into
buckets (``_stretch``). The window runs within each bucket, and a one-row summary per bucket propagates
state across bucket boundaries. Results are identical to those of a standard window.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastemap.kernels.runs import pack_runs
from tastemap.limits import GROUP_ROWS
from tastemap.operators.skew import SAMPLES_PER_TASK, fits_one_task, sample_by_hash
from tastemap.sources.scratch import materialize

# Cap the number of range boundaries to bound the broadcasts below. Beyond this, buckets grow larger instead.
_MAX_CUTS = 65_536

# Likewise, cap the number of tasks per window operation to bound scheduler overhead.
_MAX_TASKS = 65_536


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations. Create with ``ordered_groups`` and read the result from ``rows``.

    Chained operations on unbucketed groups share one shuffle. ``tasks`` is the estimated number of tasks
    needed to keep each within ``GROUP_ROWS`` rows.
    """

    table: DataFrame
    keys: list[str]
    order: list[str]
    is_cut: bool
    has_carried: bool = False
    tasks: int = 1

    @property
    def rows(self) -> DataFrame:
        return self.table.drop("_stretch")

    def where(self, condition: Column | str) -> "OrderedGroups":
        return replace(self, table=self.table.where(condition))

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        nearest: Mapping[str, Column] | None = None,
        backwards: bool = False,
    ) -> "OrderedGroups":
        """Add running aggregates over the group's preceding rows, or its following rows if ``backwards``.

        Each entry in ``sums`` is a cumulative sum starting at zero. Each entry in ``nearest`` takes the
        closest non-null value. Both exclude the current row.
        """
        if self.has_carried:
            return self._stored().running(sums, nearest, backwards)
        sums, nearest = sums or {}, nearest or {}
        row_window, bucket_window = self._windows(backwards)
        windowed = replace(
            self,
            table=self.table.withColumns(
                _running_aggregates(sums, nearest, row_window)
            ),
        )
        if not self.is_cut:
            return windowed

        sort_key = F.struct(*self.order)
        last_by = F.min_by if backwards else F.max_by
        totals = [F.sum(value).alias(f"_{name}") for name, value in sums.items()]
        last_values = [
            last_by(value, F.when(value.isNotNull(), sort_key)).alias(f"_{name}")
            for name, value in nearest.items()
        ]
        summaries = self._cut_rows().groupBy(*self._stretch).agg(*totals, *last_values)
        sum_columns, nearest_columns = (
            {f"_{name}": F.col(f"_{name}") for name in names}
            for names in (sums, nearest)
        )
        merge_exprs = {name: F.expr(f"{name} + coalesce(_{name}, 0)") for name in sums}
        merge_exprs |= {name: F.coalesce(name, f"_{name}") for name in nearest}
        return windowed._carry_over(
            summaries.withColumns(
                _running_aggregates(sum_columns, nearest_columns, bucket_window)
            ),
            merge_exprs,
        )

    def preceding(self, column: str, count: int, name: str) -> "OrderedGroups":
        """Add an array column ``name`` with up to ``count`` preceding values of ``column``, oldest first."""
        if self.has_carried:
            return self._stored().preceding(column, count, name)
        row_window, bucket_window = self._windows(backwards=False)
        lags = F.array(
            *(F.lag(column, offset).over(row_window) for offset in range(count, 0, -1))
        )
        num_lags = F.least(F.row_number().over(row_window) - 1, F.lit(count))
        windowed = replace(
            self,
            table=self._spread().withColumn(
                name, F.slice(lags, count + 1 - num_lags, num_lags)
            ),
        )
        if not self.is_cut:
            return windowed

        reverse_window, _ = self._windows(backwards=True)
        tails = (
            self._cut_rows()
            .withColumn("_from_end", F.row_number().over(reverse_window))
            .where(F.col("_from_end") <= count)
            .groupBy(*self._stretch)
            .agg(collect_in_order(column, self.order).alias("_tail"))
        )
        # A bucket may hold a single row, so look back over up to ``count`` buckets.
        prior_values = F.flatten(
            F.collect_list("_tail").over(bucket_window.rowsBetween(-count, -1))
        )
        all_values = F.concat(f"_{name}", name)
        last_values = F.slice(
            all_values, F.greatest(F.size(all_values) - count + 1, F.lit(1)), count
        )
        bucket_state = tails.select(*self._stretch, prior_values.alias(f"_{name}"))
        return windowed._carry_over(bucket_state, {name: F.coalesce(last_values, name)})

    def in_parts(self, value: Column | str, length: int, name: str) -> DataFrame:
        """Chunk each group into arrays ``name`` of ``length`` values (the last may be shorter), with 0-based ``part``."""
        if not self.is_cut:
            numbered = self.running(sums={"_place": F.lit(1)}).rows
            chunks = numbered.groupBy(
                *self.keys, F.expr(f"_place DIV {length}").alias("part")
            )
            return chunks.agg(collect_in_order(value, ["_place"]).alias(name))
        return self.in_runs(value).in_parts(length, name)

    def in_runs(self, value: Column | str) -> "SortedRuns":
        """Sort the groups and materialize their values as one row per sorted run, which is much cheaper to scan."""
        df = self.table.withColumn(
            "_value", F.col(value) if isinstance(value, str) else value
        )
        df = df.repartition(*self._stretch).sortWithinPartitions(
            *self._stretch, *self.order
        )
        schema = df.selectExpr(
            *self._stretch,
            "0L AS _batch",
            "true AS _at_edge",
            "array(_value) AS _values",
        ).schema
        pack_fn = partial(pack_runs, self._stretch)
        runs = materialize(
            df.select(*self._stretch, "_value").mapInArrow(
                pack_fn, schema.simpleString()
            )
        )

        is_partial = F.expr(
            "_at_edge OR _stretch IS NOT NULL" if self.is_cut else "_at_edge"
        )
        partial_runs = OrderedGroups(
            runs.where(is_partial), self.keys, ["_batch"], self.is_cut
        )
        with_offsets = partial_runs.running(
            sums={"_place": F.size("_values")}
        ).rows.select(*self.keys, "_place", "_values")
        return SortedRuns(
            runs.where(~is_partial).selectExpr(*self.keys, "0L AS _place", "_values"),
            with_offsets,
            self.keys,
        )

    def _stored(self) -> "OrderedGroups":
        """Materialize the table. Bucketed operations read their input twice, so each chained one would double the work."""
        return replace(self, table=materialize(self.table), has_carried=False)

    def _spread(self) -> DataFrame:
        """Repartition to bound task size. Spark sizes tasks by their input, not by the output of the window."""
        if self.tasks <= self.table.sparkSession.sparkContext.defaultParallelism:
            return self.table
        return self.table.repartition(min(self.tasks, _MAX_TASKS), *self._stretch)

    @property
    def _stretch(self) -> list[str]:
        return [*self.keys, "_stretch"] if self.is_cut else self.keys

    def _windows(self, backwards: bool) -> tuple[WindowSpec, WindowSpec]:
        """Return the window over a bucket's rows and the window over a group's buckets."""
        direction = F.desc if backwards else F.asc
        return (
            Window.partitionBy(*self._stretch).orderBy(*map(direction, self.order)),
            Window.partitionBy(*self.keys).orderBy(direction("_stretch")),
        )

    def _cut_rows(self) -> DataFrame:
        return self.table.where(F.col("_stretch").isNotNull())

    def _carry_over(
        self, bucket_state: DataFrame, merge_exprs: dict[str, Column]
    ) -> "OrderedGroups":
        joined = self.table.join(
            F.broadcast(bucket_state), self._stretch, "left"
        ).withColumns(merge_exprs)
        return replace(self, table=joined.select(*self.table.columns), has_carried=True)


@dataclass(frozen=True)
class SortedRuns:
    """Groups stored as sorted runs. Each row holds consecutive ``_values`` and their start offset, ``_place``.

    Most runs are known to cover a complete group (``whole``). Only partial runs (``pieces``) are shuffled again.
    """

    whole: DataFrame
    pieces: DataFrame
    keys: list[str]

    def in_parts(self, length: int, name: str) -> DataFrame:
        """Chunk each group into arrays ``name`` of ``length`` values (the last may be shorter), with 0-based ``part``."""
        chunk_ids = f"explode(sequence(_place DIV {length}, (_place + size(_values) - 1) DIV {length})) AS part"
        start = f"greatest(part * {length} - _place, 0)"
        end = f"least((part + 1) * {length} - _place, size(_values))"
        run_slice = F.expr(f"slice(_values, int({start} + 1), int({end} - {start}))")
        complete_runs, partial_runs = (
            runs.selectExpr("*", chunk_ids) for runs in (self.whole, self.pieces)
        )
        merged = partial_runs.groupBy(*self.keys, "part").agg(
            F.flatten(collect_in_order(run_slice, ["_place"])).alias(name)
        )
        return complete_runs.select(
            *self.keys, "part", run_slice.alias(name)
        ).unionByName(merged)

    def split_last(self, name: str, count: str) -> tuple["SortedRuns", DataFrame]:
        """Remove the last value from each group that has at least two.

        Return the remaining runs, and per group the removed value (``name``) and the number left (``count``).
        """
        last = F.element_at("_values", -1)
        size = F.size("_values").cast("bigint")
        last_values = self.pieces.groupBy(*self.keys).agg(
            F.max("_place").alias("_place"),
            F.max_by(last, "_place").alias(name),
            (F.sum(size) - 1).alias(count),
        )
        last_values = last_values.unionByName(
            self.whole.select(
                *self.keys, "_place", last.alias(name), (size - 1).alias(count)
            )
        )
        last_values = materialize(last_values.where(F.col(count) > 0))

        complete_runs = self.whole.withColumn(
            "_values", F.expr("slice(_values, 1, greatest(size(_values) - 1, 1))")
        )
        partial_runs = self.pieces.join(
            last_values.hint("merge"), [*self.keys, "_place"], "left"
        )
        partial_runs = partial_runs.withColumn(
            "_values", F.expr(f"slice(_values, 1, size(_values) - nvl2({count}, 1, 0))")
        )
        remaining = SortedRuns(
            complete_runs,
            partial_runs.select(*complete_runs.columns).where("size(_values) > 0"),
            self.keys,
        )
        return remaining, last_values.drop("_place")


def ordered_groups(rows: DataFrame, keys: list[str], order: list[str]) -> OrderedGroups:
    """Group ``rows`` by ``keys``, sorted ascending by ``order``. These columns must form a non-null unique key."""
    boundaries, num_tasks = (
        (None, 1)
        if fits_one_task(rows)
        else _compute_range_boundaries(rows.select(*keys, *order), keys, order)
    )
    max_boundaries = (
        boundaries.agg(F.max(F.size("_cuts"))).first()[0]
        if boundaries is not None
        else None
    )
    if not max_boundaries:
        return OrderedGroups(rows, keys, order, is_cut=False, tasks=num_tasks)

    # Binary search for each row's bucket id: the number of boundaries at or before it. Null in unbucketed groups.
    df = rows.join(F.broadcast(boundaries), keys, "left").withColumn(
        "_stretch", F.when(F.col("_cuts").isNotNull(), 0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        reached_boundary = (
            f"get(_cuts, _stretch + {2**power - 1}) <= struct({', '.join(order)})"
        )
        df = df.withColumn(
            "_stretch", F.expr(f"_stretch + IF({reached_boundary}, {2**power}, 0)")
        )
    return OrderedGroups(
        df.select(*rows.columns, "_stretch"), keys, order, is_cut=True, tasks=num_tasks
    )


def collect_in_order(column: str | Column, order: list[str]) -> Column:
    """Collect ``column`` into an array sorted by ``order``. Use only for groups of bounded size."""
    value = F.col(column) if isinstance(column, str) else column
    return F.sort_array(F.collect_list(F.struct(*order, value.alias("_value"))))[
        "_value"
    ]


def _running_aggregates(
    sums: Mapping[str, Column], nearest: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.coalesce(F.sum(value).over(frame), F.lit(0))
        for name, value in sums.items()
    }
    return totals | {
        name: F.last(value, ignorenulls=True).over(frame)
        for name, value in nearest.items()
    }


def _compute_range_boundaries(
    df: DataFrame, keys: list[str], order: list[str]
) -> tuple[DataFrame | None, int]:
    """Return each large group's bucket lower bounds as a sorted array ``_cuts``, or None if no group is large.

    Also return the number of tasks needed for all rows, estimated from the same sample.
    """
    stride = math.ceil(GROUP_ROWS.of(df) / SAMPLES_PER_TASK)
    sample = sample_by_hash(df, stride).persist()
    try:
        group_counts = sample.groupBy(*keys).count()
        total_samples, skewed_samples = group_counts.selectExpr(
            "sum(count)", f"sum(count) FILTER (WHERE count >= {SAMPLES_PER_TASK})"
        ).first()
        num_tasks = math.ceil((total_samples or 1) / SAMPLES_PER_TASK)
        if not skewed_samples:
            return None, num_tasks
        downsampled = sample_by_hash(
            sample, stride * math.ceil(skewed_samples / (SAMPLES_PER_TASK * _MAX_CUTS))
        )
        sorted_samples = F.sort_array(F.collect_list(F.struct(*order)))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_TASK == 0
        )
        return (
            materialize(
                downsampled.groupBy(*keys)
                .agg(boundaries.alias("_cuts"))
                .where(F.size("_cuts") > 0)
            ),
            num_tasks,
        )
    finally:
        sample.unpersist()

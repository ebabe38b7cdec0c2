"""Skew-resistant window operations that distribute each key across tasks.

``Window.partitionBy("feed")`` would send all rows of a high-volume feed to a single task. A
:class:`Timeline` splits each key's rows into slices, hourly by default, and runs the window within
each slice. A second window combines the slices using only one or two rows from each. The result
matches a plain window regardless of the slice width.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lobbylens.functions import clock

SLICE_SETTING = "spark.lobbylens.sliceSeconds"

# An aggregate function that can merge its partial results (F.sum, F.min or F.max), and its input.
AggregateSpec = tuple[Callable[[str], Column], Column]

_SLICE = "_slice"
_LANE = "_lane"


def _lane(at_edge: Column) -> Column:
    """Return the sub-partition key for the second window.

    Rows at a slice boundary get null, so they share one partition per key with the boundary rows
    of adjacent slices. Interior rows are already resolved and stay partitioned by slice.
    """
    return F.when(~at_edge, F.col(_SLICE))


class Timeline:
    """Rows partitioned by key and sorted by columns that must be non-null and have no ties.

    ``slice_id`` assigns rows to slices and must be non-decreasing in sort order. If omitted, the
    first sort column must be a timestamp and is sliced every ``spark.lobbylens.sliceSeconds``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_id: Column | None = None,
    ) -> None:
        if slice_id is None:
            slice_seconds = df.sparkSession.conf.get(
                SLICE_SETTING, str(clock.HOUR_SECONDS)
            )
            slice_id = clock.slot(order_by[0], int(slice_seconds))
        self._rows = df.withColumn(_SLICE, slice_id)
        self._keys = keys
        self._order = order_by
        self._within = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
        self._lanes = Window.partitionBy(*keys, _LANE)

    def _spread(self, df: DataFrame) -> DataFrame:
        # Repartition explicitly, or Spark would reuse an existing partitioning by the key alone.
        return df.repartition(*self._keys, _SLICE)

    def with_previous(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Add a ``previous`` struct of the preceding row's ``columns``, null for a key's first row.

        Prefer ``where`` to filtering the result, as it also prunes rows before the second window.
        """
        return self._with_neighbour("previous", columns, 1, where)

    def with_next(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Add a ``next`` struct of the following row's ``columns``. See :meth:`with_previous`."""
        return self._with_neighbour("next", columns, -1, where)

    def _with_neighbour(
        self, name: str, columns: Sequence[str], offset: int, where: Column | None
    ) -> DataFrame:
        predicate = F.lit(True) if where is None else where
        neighbour = F.lag(F.struct(*columns), offset)
        opposite = F.lag(self._order[0], -offset).over(self._within)
        return (
            self._spread(self._rows)
            .withColumns({name: neighbour.over(self._within), "_opposite": opposite})
            .withColumn(
                _LANE, _lane(at_edge=F.col(name).isNull() | F.col("_opposite").isNull())
            )
            .filter(F.col(_LANE).isNull() | predicate)
            .withColumn(
                name,
                F.coalesce(name, neighbour.over(self._lanes.orderBy(*self._order))),
            )
            .filter(predicate)
            .drop(_SLICE, _LANE, "_opposite")
        )

    def with_earlier(
        self, initial: DataFrame | None = None, **aggs: AggregateSpec
    ) -> DataFrame:
        """Add a running aggregate over all preceding rows for each ``name=(agg_fn, value)``.

        ``agg_fn`` is ``F.sum``, ``F.max`` or ``F.min``; the result is null if no row precedes.
        ``initial`` holds the keys and a starting value for each name, treated as preceding every
        row. The input is read twice, so materialize it first if it is expensive to compute.
        """

        def aggregate_preceding(df: DataFrame, window: WindowSpec) -> DataFrame:
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggs.items()}
            )

        df = self._rows.withColumns({name: value for name, (_, value) in aggs.items()})
        slice_aggs = df.groupBy(*self._keys, _SLICE).agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()]
        )
        if initial is not None:
            slice_aggs = slice_aggs.unionByName(initial, allowMissingColumns=True)
        # Seed each slice with one row that aggregates all preceding slices. Its sort columns are
        # null, so it sorts first and is easy to filter out afterwards.
        seeds = aggregate_preceding(
            slice_aggs, Window.partitionBy(*self._keys).orderBy(_SLICE)
        )
        seeded = df.unionByName(
            seeds.filter(F.col(_SLICE).isNotNull()), allowMissingColumns=True
        )
        cumulative = aggregate_preceding(self._spread(seeded), self._within)
        return cumulative.filter(F.col(self._order[0]).isNotNull()).drop(_SLICE)

    def runs(
        self, value_col: str, max_gap: int | None = None, **aggs: AggregateSpec
    ) -> DataFrame:
        """Group consecutive rows with equal ``value_col`` into runs (gaps and islands).

        A gap of more than ``max_gap`` seconds also starts a new run. Returns one row per run with
        the keys, ``value_col``, ``start_ts``, ``end_ts``, the ``aggs`` and ``place``, a sort key
        that gives the original order of each key's runs.
        """

        def assign_run_id(
            start: str, end: str, window: WindowSpec, can_merge: Column
        ) -> Column:
            same_run = can_merge & (F.lag(value_col).over(window) == F.col(value_col))
            if max_gap is not None:
                same_run &= F.col(start) - F.lag(end).over(
                    window
                ) <= clock.interval_seconds(max_gap)
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return F.count_if(~same_run.eqNullSafe(True)).over(frame)

        ts_col = self._order[0]
        agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()]
        partial_runs = (
            self._spread(self._rows)
            .withColumn("_closes", F.lead(ts_col).over(self._within).isNull())
            .withColumn(
                "_piece", assign_run_id(ts_col, ts_col, self._within, F.lit(True))
            )
            .withColumns({name: value for name, (_, value) in aggs.items()})
            .groupBy(*self._keys, _SLICE, "_piece", value_col)
            .agg(
                F.min(ts_col).alias("start_ts"),
                F.max(ts_col).alias("end_ts"),
                F.bool_or("_closes").alias("_closes"),
                *agg_exprs,
            )
        )
        is_first_in_slice = F.col("_piece") == 1
        merge_window = self._lanes.orderBy(_SLICE, "_piece")
        return (
            partial_runs.withColumn(
                _LANE, _lane(at_edge=is_first_in_slice | F.col("_closes"))
            )
            .withColumn(
                "_run",
                assign_run_id("start_ts", "end_ts", merge_window, is_first_in_slice),
            )
            .groupBy(*self._keys, _LANE, "_run", value_col)
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.min(F.struct(_SLICE, "_piece")).alias("place"),
                *agg_exprs,
            )
            .drop(_LANE, "_run")
        )

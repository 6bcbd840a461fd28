"""Range joins between timestamps and periods. Periods are ``[start, end)`` by default; a null end is unbounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import holds
from tapeloom.functions.temporal import epoch_micros
from tapeloom.operators.joins import TILE_ROWS, join_summary, tile_for_join, stack
from tapeloom.operators.ordering import RunningAggregate, with_running
from tapeloom.operators.ticks import Width, bucket_of
from tapeloom.workspace import materialize


def totals_in_periods(
    periods: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    bounds: tuple[str, str],
    time_col: str,
    event_id_col: str,
    sums: Mapping[str, Column],
    bucket_width: Width,
) -> DataFrame:
    """Add to each distinct period the ``sums`` over its events and ``first_event``, the id of its earliest event.

    Periods and events are never paired, so the cost is linear however many periods overlap. Period boundaries are
    unioned with the events, and each total is the difference between the reverse running sums at the start and end.
    """
    start, end = map(F.col, bounds)
    edges = F.array(start, F.when(end < start, start).otherwise(end))
    boundary_rows = periods.select(
        *by,
        F.struct(*periods.columns).alias("_period"),
        F.posexplode(edges).alias("_edge", "_at"),
    )
    amounts = [expr.alias(f"_{name}") for name, expr in sums.items()]
    event_rows = events.select(
        *by,
        F.col(time_col).alias("_at"),
        F.struct(time_col, event_id_col).alias("_event"),
        *amounts,
    )
    timeline = stack(
        [
            boundary_rows.filter(F.isnotnull("_at")),
            event_rows.join(periods, list(by), "left_semi"),
        ]
    )

    reverse_aggs = {
        name: RunningAggregate(F.sum, f"_{name}", "from") for name in sums
    } | {"_next": RunningAggregate(F.min, "_event", "from")}
    running_df = with_running(
        timeline,
        by,
        ["_at"],
        reverse_aggs,
        bucket_of(epoch_micros("_at"), bucket_width),
        with_peers=True,
    )
    is_start = F.col("_edge") == 0
    differences = [
        F.sum(F.when(is_start, F.col(name)).otherwise(-F.col(name))).alias(name)
        for name in sums
    ]
    totals = (
        running_df.filter(F.isnotnull("_period"))
        .groupBy("_period")
        .agg(*differences, F.min("_next").alias("_next"))
    )
    first_event = F.when(
        end.isNull() | (F.col("_next")[time_col] < end), F.col("_next")[event_id_col]
    )
    return (
        totals.select("_period.*", *sums, "_next")
        .withColumn("first_event", first_event)
        .drop("_next")
    )


def join_points_to_periods(
    points: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
    closed: str = "left",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join each point to every period with the same key that contains it.

    ``closed`` specifies which bounds are inclusive: ``left``, ``right``, ``both`` or ``neither``. Apart from ``by``,
    the two DataFrames must have different column names.

    Each period is binned on a time grid just coarse enough to cover it with at most nine cells, and each point is
    assigned one cell in every grid its key uses. This gives an equi-join on cells whose cost scales with the number of
    true matches, whether periods last seconds or years. A cell with more than ``tile_rows`` on either side is split.
    """
    point_time, (start, end) = F.col(time_col), map(F.col, bounds)
    max_times = points.groupBy(*by).agg(F.max(time_col).alias("_horizon"))
    spans = join_summary(periods, max_times, by).withColumns(
        {"_from": epoch_micros(start), "_to": epoch_micros(F.least(end, "_horizon"))}
    )
    spans = spans.filter(F.col("_from") <= F.col("_to"))
    spans = spans.withColumn(
        "_grid",
        (F.floor(F.log2(F.col("_to") - F.col("_from") + 1) / 3) * 3).cast("int"),
    )

    def to_cell(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_grid"))

    period_cells = spans.withColumn(
        "_cell", F.explode(F.sequence(to_cell(F.col("_from")), to_cell(F.col("_to"))))
    )
    grids = spans.groupBy(*by).agg(F.collect_set("_grid").alias("_grids"))
    point_cells = join_summary(points, grids, by).withColumn(
        "_grid", F.explode("_grids")
    )
    point_cells = point_cells.withColumn("_cell", to_cell(epoch_micros(point_time)))
    point_cells, period_cells, join_keys = tile_for_join(
        materialize(point_cells),
        materialize(period_cells),
        [*by, "_grid", "_cell"],
        tile_rows,
    )
    candidates = point_cells.join(period_cells, join_keys)
    has_started = (
        point_time >= start if closed in ("left", "both") else point_time > start
    )
    has_ended = point_time > end if closed in ("right", "both") else point_time >= end
    period_cols = [name for name in periods.columns if name not in by]
    return candidates.filter(has_started & (end.isNull() | ~has_ended)).select(
        *points.columns, *period_cols
    )


def overlapping_periods(
    periods: DataFrame, by: Sequence[str], id_col: str, bounds: tuple[str, str]
) -> DataFrame:
    """Return each pair of overlapping periods with the same key once, with the lower id first.

    Two periods overlap exactly when one starts inside the other, so this joins start times to periods.
    """
    start, end = map(F.col, bounds)
    earlier_id, later_id = F.col(id_col), F.col("_id")
    non_empty = periods.filter(end.isNull() | (end > start)).select(
        *by, id_col, *bounds
    )
    pairs = join_points_to_periods(
        non_empty.toDF(*by, "_id", "_start", "_end"), non_empty, by, "_start", bounds
    )
    return pairs.filter((F.col("_start") > start) | (later_id > earlier_id)).select(
        F.least(earlier_id, later_id).alias(id_col),
        F.greatest(earlier_id, later_id).alias(f"other_{id_col}"),
        *by,
        F.col("_start").alias("overlap_start"),
        F.least(end, "_end").alias("overlap_end"),
    )


def merge_periods(
    periods: DataFrame, by: Sequence[str], bounds: tuple[str, str]
) -> DataFrame:
    """Merge overlapping or adjacent periods per key (gaps and islands), adding ``n_periods`` and ``previous_end``.

    Empty periods are ignored. A new island begins at each start that is later than all previous ends.
    """
    start, end = map(F.col, bounds)
    starts = periods.filter(end.isNull() | (end > start)).groupBy(*by, start)
    max_end = F.max(F.struct(end.isNull().alias("never"), end.alias("at")))
    starts = starts.agg(max_end.alias("_end"), F.count("*").alias("_n"))
    running_df = with_running(
        starts, by, [start], {"_reached": RunningAggregate(F.max, "_end", "before")}
    )
    is_covered = holds(F.col("_reached.never") | (F.col("_reached.at") >= start))
    island_start = F.when(
        ~is_covered, F.struct(start, F.col("_reached.at").alias("previous_end"))
    )
    islands = with_running(
        running_df, by, [start], {"_spell": RunningAggregate(F.max, island_start)}
    ).groupBy(*by, "_spell")
    islands = islands.agg(
        F.max("_end")["at"].alias(bounds[1]), F.sum("_n").alias("n_periods")
    )
    return islands.select(*by, "_spell.*", bounds[1], "n_periods")

"""Gap detection and filling for keyed time series.

A series is identified by its key columns; every value column is filled on
the series' own regular grid.  The whole pipeline runs on one hash
partitioning by series key:

1. ``infer_steps``/``regularize`` compute, in one sorted pass per series, the
   previous time, the series' row count, first time and the median positive
   step (exact ``percentile`` over the window partition).
2. Each observed on-grid row is expanded into itself plus the created rows
   up to its on-grid successor (``posexplode`` of a ``sequence``), so
   created rows are generated only where the grid has holes and no per-series
   array of the whole grid is ever built.  ``Generate`` keeps the
   partitioning, so no second shuffle is needed.
3. Fills take the left and right anchors from ``lag`` and ``lead`` that skip
   NULLs, which pass over a series once however long the gaps are, and range
   frames for the previous-period value.  No frame runs to
   ``unboundedFollowing``, which Spark would re-evaluate per row.

Series windows hold one series at a time; a series' length is bounded by its
time span and step, not by the table size, so skewed tables with many rows
per *area* still spread over many series keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


@dataclass(frozen=True)
class SeriesSpec:
    """Names the time column, the series key columns and the value columns of a table."""

    time: str
    keys: tuple[str, ...]
    values: tuple[str, ...]


@dataclass(frozen=True)
class FillOptions:
    max_gap: int = 24
    min_points: int = 3
    period_seconds: int = 24 * 3600


def _w(spec: SeriesSpec):
    return Window.partitionBy(*spec.keys).orderBy(spec.time)


def _wall(spec: SeriesSpec):
    return Window.partitionBy(*spec.keys)


def _median_step_us(diff_us: Column, window=None) -> Column:
    """Median of positive steps, rounded half-even to whole seconds, at least one second (micros)."""
    med = F.percentile(F.when(diff_us > 0, diff_us), F.lit(0.5))
    if window is not None:
        med = med.over(window)
    secs = F.greatest(F.bround(med / F.lit(float(MICROS)), 0), F.lit(1.0))
    return (secs * MICROS).cast("long")


def annotate_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``_n`` (rows), ``_t0`` (first time, micros) and ``_step`` (median step, micros) per series, and ``_again`` where a time repeats.

    One shuffle by series key and one sort; the whole-partition windows reuse
    the sorted order.  Of rows with the same time, the one with the greatest
    values comes first.
    """
    t = F.unix_micros(F.col(spec.time))
    ordered = Window.partitionBy(*spec.keys).orderBy(spec.time, *[F.col(v).desc_nulls_last() for v in spec.values])
    with_prev = df.where(F.col(spec.time).isNotNull()).withColumn("_tu", t).withColumn("_prev", F.lag("_tu").over(ordered))
    wall = _wall(spec)
    return (
        with_prev.withColumn("_n", F.count(F.lit(1)).over(wall))
        .withColumn("_t0", F.min("_tu").over(wall))
        .withColumn("_step", _median_step_us(F.col("_tu") - F.col("_prev"), wall))
        .withColumn("_again", F.col("_prev").eqNullSafe(F.col("_tu")))
        .drop("_prev")
    )


def infer_steps(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """The time step of every series in whole seconds (NULL below two distinct times)."""
    t = F.unix_micros(F.col(spec.time))
    diffs = df.where(F.col(spec.time).isNotNull()).withColumn("_d", t - F.lag(t).over(_w(spec)))
    return diffs.groupBy(*spec.keys).agg((_median_step_us(F.col("_d")) / MICROS).cast("long").alias("step_seconds"))


def regularize(df: DataFrame, spec: SeriesSpec, min_points: int = 3) -> DataFrame:
    """Every series on its regular grid from its first to last on-grid time.

    Off-grid rows drop; absent grid times become rows with NULL values and
    ``created_row`` true.  Series with fewer than ``min_points`` rows (or
    without a step) pass through unchanged.  Adds ``_n``, ``_step``,
    ``_t0``, ``_pos`` (grid index) and ``_regular`` for later stages.
    """
    base = annotate_series(df.select(spec.time, *spec.keys, *spec.values), spec)
    regular = (F.col("_n") >= min_points) & F.col("_step").isNotNull()
    on_grid = F.pmod(F.col("_tu") - F.col("_t0"), F.col("_step")) == 0
    # One row per (series, time) even if the source repeats a time.
    kept = base.where((~regular | on_grid) & ~F.col("_again")).withColumn("_regular", regular)
    nxt = F.lead("_tu").over(_w(spec))
    kept = kept.withColumn("_next", F.when(F.col("_regular"), nxt))
    stop = F.when(F.col("_next").isNotNull() & (F.col("_next") - F.col("_step") >= F.col("_tu")), F.col("_next") - F.col("_step")).otherwise(F.col("_tu"))
    seq = F.when(F.col("_regular"), F.sequence(F.col("_tu"), stop, F.col("_step"))).otherwise(F.array(F.col("_tu")))
    expanded = kept.select("*", F.posexplode(seq).alias("_k", "_gu")).drop("_next")
    created = F.col("_k") > 0
    cols = [F.col(k) for k in spec.keys]
    values = [F.when(created, F.lit(None).cast("double")).otherwise(F.col(v)).alias(v) for v in spec.values]
    return expanded.select(
        *cols,
        F.timestamp_micros(F.col("_gu")).alias(spec.time),
        *values,
        created.alias("created_row"),
        "_n",
        "_step",
        "_t0",
        F.when(F.col("_regular"), ((F.col("_gu") - F.col("_t0")) / F.col("_step")).cast("long")).alias("_pos"),
        "_regular",
    )


def on_grid(df: DataFrame, spec: SeriesSpec, min_points: int = 3) -> DataFrame:
    """The series on their regular grid; a frame that ``regularize`` made is used as it is."""
    return df if {"_pos", "_step", "_t0", "_regular"} <= {*df.columns} else regularize(df, spec, min_points)


def _anchors(spec: SeriesSpec, value: str, max_gap: int) -> tuple[Column, Column]:
    """Nearest observed (position, time, value) before and after each row, within ``max_gap`` grid positions."""
    keys = ", ".join(f"`{k}`" for k in spec.keys)
    obs = f"if(`{value}` is null, null, named_struct('p', _pos, 't', unix_micros(`{spec.time}`), 'v', `{value}`))"
    left, right = (F.expr(f"{side}({obs}) ignore nulls over (partition by {keys} order by `{spec.time}`)") for side in ("lag", "lead"))
    return F.when(F.col("_pos") - left["p"] <= max_gap, left), F.when(right["p"] - F.col("_pos") <= max_gap, right)


def linear_fill_column(df: DataFrame, spec: SeriesSpec, value: str, max_gap: int, out: str | None = None) -> DataFrame:
    """Time-weighted interpolation of NULL runs no longer than ``max_gap`` with observed values on both sides.

    Adds ``<out>`` (filled value) and ``_filled_<value>`` (whether imputed).
    """
    out = out or value
    left, right = _anchors(spec, value, max_gap)
    d = df.withColumn("_l", left).withColumn("_r", right)
    run_len = F.col("_r.p") - F.col("_l.p") - 1
    eligible = F.col(value).isNull() & F.col("_regular") & F.col("_l").isNotNull() & F.col("_r").isNotNull() & (run_len <= max_gap)
    t = F.unix_micros(spec.time)
    interp = F.col("_l.v") + (F.col("_r.v") - F.col("_l.v")) * (t - F.col("_l.t")) / (F.col("_r.t") - F.col("_l.t"))
    d = d.withColumn(f"_filled_{value}", eligible).withColumn(out, F.when(eligible, interp).otherwise(F.col(value)))
    return d.drop("_l", "_r")


def fill_linear(df: DataFrame, spec: SeriesSpec, max_gap: int = 24, min_points: int = 3) -> DataFrame:
    """Regularise and linearly fill every value column; adds ``created_row`` and ``filled_columns``."""
    grid = regularize(df, spec, min_points)
    for v in spec.values:
        grid = linear_fill_column(grid, spec, v, max_gap)
    names = F.array_compact(F.array(*[F.when(F.col(f"_filled_{v}"), F.lit(v)) for v in spec.values]))
    return grid.withColumn("filled_columns", F.array_join(names, ","))


def run_metadata(df: DataFrame, method: str, run_id: str, filled_at: datetime) -> DataFrame:
    return df.withColumn("method", F.lit(method)).withColumn("run_id", F.lit(run_id)).withColumn("filled_at", F.lit(filled_at))


def find_gaps(df: DataFrame, spec: SeriesSpec, value: str, max_gap: int = 24, min_points: int = 3) -> DataFrame:
    """Maximal NULL runs on each regular grid: start, end, length, created points and eligibility."""
    grid = regularize(df, spec, min_points).where(F.col("_regular"))
    island = F.count(value).over(_w(spec).rowsBetween(Window.unboundedPreceding, 0))
    nulls = grid.withColumn("_island", island).where(F.col(value).isNull())
    gaps = nulls.groupBy(*spec.keys, "_island").agg(
        F.min(spec.time).alias("gap_start"),
        F.max(spec.time).alias("gap_end"),
        F.count(F.lit(1)).alias("points"),
        F.count_if("created_row").alias("created_points"),
    )
    return gaps.select(*spec.keys, "gap_start", "gap_end", "points", "created_points", (F.col("points") <= max_gap).alias("eligible"))


def _run_bounds(spec: SeriesSpec, value: str, max_gap: int) -> tuple[Column, Column, Column]:
    left, right = _anchors(spec, value, max_gap)
    return left, right, F.col("_r.p") - F.col("_l.p") - 1


def _eligible_points(df: DataFrame, spec: SeriesSpec, value: str, max_gap: int) -> DataFrame:
    """Mark NULL points of runs of length <= ``max_gap`` (edges included); add left/right anchors ``_l``/``_r``.

    A run touching the series edge has one anchor; its length is measured
    against the edge of the grid.
    """
    left, right = _anchors(spec, value, max_gap)
    d = df.withColumn("_l", left).withColumn("_r", right)
    last_pos = F.max("_pos").over(_wall(spec))
    d = d.withColumn("_last", last_pos)
    start = F.coalesce(F.col("_l.p") + 1, F.when(F.col("_pos") - max_gap <= 0, F.lit(0)))
    end = F.coalesce(F.col("_r.p") - 1, F.when(F.col("_pos") + max_gap >= F.col("_last"), F.col("_last")))
    length = end - start + 1
    eligible = F.col(value).isNull() & F.col("_regular") & start.isNotNull() & end.isNotNull() & (length <= max_gap)
    return d.withColumn("_eligible", eligible).drop("_last")


def _linear_from_anchors(spec: SeriesSpec) -> Column:
    t = F.unix_micros(spec.time)
    return F.when(
        F.col("_l").isNotNull() & F.col("_r").isNotNull(),
        F.col("_l.v") + (F.col("_r.v") - F.col("_l.v")) * (t - F.col("_l.t")) / (F.col("_r.t") - F.col("_l.t")),
    )


def _previous_period(spec: SeriesSpec, value: str, period_seconds: int) -> Column:
    """The originally observed value exactly one period earlier (range frame on epoch seconds)."""
    w = Window.partitionBy(*spec.keys).orderBy(F.unix_seconds(spec.time)).rangeBetween(-period_seconds, -period_seconds)
    return F.first(F.col(value), ignorenulls=True).over(w)


def fill_previous_period(df: DataFrame, spec: SeriesSpec, value: str, options: FillOptions = FillOptions()) -> DataFrame:
    """Eligible NULL points take the observed value one period earlier, else the linear value, else stay NULL."""
    grid = on_grid(df, spec, options.min_points)
    d = _eligible_points(grid, spec, value, options.max_gap).withColumn("_prev", _previous_period(spec, value, options.period_seconds))
    candidate = F.coalesce(F.col("_prev"), _linear_from_anchors(spec))
    filled = F.col("_eligible") & candidate.isNotNull()
    return d.withColumn("filled", filled).withColumn(value, F.when(filled, candidate).otherwise(F.col(value)))


def fill_seasonal_linear(df: DataFrame, spec: SeriesSpec, value: str, options: FillOptions = FillOptions(), weight: float = 0.7) -> DataFrame:
    """Eligible NULL points take ``weight * previous-period + (1 - weight) * linear``, or whichever exists."""
    grid = on_grid(df, spec, options.min_points)
    d = _eligible_points(grid, spec, value, options.max_gap).withColumn("_prev", _previous_period(spec, value, options.period_seconds))
    lin = _linear_from_anchors(spec)
    blend = F.when(F.col("_prev").isNotNull() & lin.isNotNull(), F.lit(weight) * F.col("_prev") + F.lit(1 - weight) * lin).otherwise(
        F.coalesce(F.col("_prev"), lin)
    )
    filled = F.col("_eligible") & blend.isNotNull()
    return d.withColumn("filled", filled).withColumn(value, F.when(filled, blend).otherwise(F.col(value)))


def fill_slot_mean(df: DataFrame, spec: SeriesSpec, value: str, options: FillOptions = FillOptions(), min_slot_obs: int = 5) -> DataFrame:
    """Eligible NULL points take the series' mean for the same UTC hour and weekday (if >= 5 observations), else the series mean.

    The slot window partitions by (series, hour, weekday), which the series
    partitioning already satisfies, so it adds a sort but no shuffle.
    """
    grid = on_grid(df, spec, options.min_points)
    d = _eligible_points(grid, spec, value, options.max_gap)
    d = d.withColumn("_hr", F.hour(spec.time)).withColumn("_dow", F.dayofweek(spec.time))
    slot_w = Window.partitionBy(*spec.keys, "_hr", "_dow")
    d = d.withColumn("_slot_mean", F.avg(value).over(slot_w)).withColumn("_slot_n", F.count(value).over(slot_w))
    d = d.withColumn("_series_mean", F.avg(value).over(_wall(spec)))
    candidate = F.when(F.col("_slot_n") >= min_slot_obs, F.col("_slot_mean")).otherwise(F.col("_series_mean"))
    filled = F.col("_eligible") & candidate.isNotNull()
    return d.withColumn("filled", filled).withColumn(value, F.when(filled, candidate).otherwise(F.col(value)))


def group_key(keys: Sequence[str]) -> Column:
    """``k1=v1|k2=v2`` with ``<null>`` for NULL values."""
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("<null>"))) for k in keys]
    return F.concat_ws("|", *parts)


def fill_metrics(filled: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Per series and value column: source, output, expected and created rows; missing before/after; filled; span; status.

    ``filled`` is the output of ``fill_linear`` (it still carries the
    original values as ``_orig_<value>`` when produced by ``fill_linear_with_originals``).
    """
    aggs = [
        F.first("_n").alias("_n"),
        F.first("_regular").alias("_regular"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("created_row").alias("_created"),
        F.min(spec.time).alias("start_time"),
        F.max(spec.time).alias("end_time"),
    ]
    for v in spec.values:
        aggs += [
            F.count_if(F.col(f"_orig_{v}").isNull()).alias(f"_mb_{v}"),
            F.count_if(F.col(v).isNull()).alias(f"_ma_{v}"),
            F.count_if(F.col(f"_filled_{v}")).alias(f"_f_{v}"),
        ]
    per_series = filled.groupBy(*spec.keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("value_column"),
                F.col(f"_mb_{v}").alias("missing_before"),
                F.col(f"_ma_{v}").alias("missing_after"),
                F.col(f"_f_{v}").alias("filled_values"),
            )
            for v in spec.values
        ]
    )
    long = per_series.select("*", F.inline(rows))
    return long.select(
        "value_column",
        group_key(spec.keys).alias("group_key"),
        F.col("_n").cast("long").alias("source_rows"),
        F.col("_rows").alias("output_rows"),
        F.col("_rows").alias("expected_rows"),
        F.col("_created").alias("created_gap_rows"),
        "missing_before",
        "missing_after",
        "filled_values",
        "start_time",
        "end_time",
        F.when(F.col("_regular"), F.lit("ok")).otherwise(F.lit("skipped_insufficient_points")).alias("status"),
    )


def fill_linear_with_originals(df: DataFrame, spec: SeriesSpec, max_gap: int = 24, min_points: int = 3) -> DataFrame:
    """``fill_linear`` that also keeps each value's pre-fill grid value as ``_orig_<value>`` (for metrics)."""
    grid = regularize(df, spec, min_points)
    for v in spec.values:
        grid = grid.withColumn(f"_orig_{v}", F.col(v))
        grid = linear_fill_column(grid, spec, v, max_gap)
    names = F.array_compact(F.array(*[F.when(F.col(f"_filled_{v}"), F.lit(v)) for v in spec.values]))
    return grid.withColumn("filled_columns", F.array_join(names, ","))


def fill_fixed_range(df: DataFrame, keys: Sequence[str], value: str, lo: datetime, hi: datetime, step_seconds: int = 3600, time: str = "ts", digits: int = 2) -> DataFrame:
    """Older variant: a fixed grid ``[lo, hi]`` for every series; only absent grid rows are interpolated.

    Present rows keep their value (even NULL).  Absent rows get the
    time-weighted interpolation between the nearest earlier and later rows
    with a value, at any distance, rounded; NULL without both.  The series'
    own rows outside the grid still serve as anchors.
    """
    series = df.select(*keys).distinct()
    grid = series.select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.make_dt_interval(secs=F.lit(step_seconds)))).alias(time))
    rows = df.select(*keys, time, value).withColumn("_present", F.lit(True))
    j = grid.withColumn("_grid", F.lit(True)).join(rows, [*keys, time], "full_outer")
    obs = F.when(F.col(value).isNotNull(), F.struct(F.unix_micros(time).alias("t"), F.col(value).alias("v")))
    asc = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_l", F.last(obs, ignorenulls=True).over(asc)).withColumn("_r", F.last(obs, ignorenulls=True).over(desc))
    t = F.unix_micros(time)
    interp = F.round(F.col("_l.v") + (F.col("_r.v") - F.col("_l.v")) * (t - F.col("_l.t")) / (F.col("_r.t") - F.col("_l.t")), digits)
    absent = F.col("_present").isNull()
    out = j.where(F.col("_grid")).select(
        *keys,
        time,
        F.when(absent, interp).otherwise(F.col(value)).alias(value),
        absent.alias("interpolated"),
    )
    return out


def align_asof(df: DataFrame, keys: Sequence[str], values: Sequence[str], lo: datetime, hi: datetime, step_seconds: int = 900, limit: int = 3, time: str = "ts") -> DataFrame:
    """Backward as-of alignment onto a fixed grid, carrying each value at most ``limit`` grid steps.

    Each value column is carried independently over its own non-NULL
    source rows.  Source and grid rows are unioned and a range frame of
    ``limit * step`` seconds picks the latest earlier non-NULL value, so no
    join on inequality is needed.
    """
    src = df.select(*keys, time, *values).groupBy(*keys, time).agg(*[F.avg(v).alias(v) for v in values])
    series = src.select(*keys).distinct()
    grid = series.select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.make_dt_interval(secs=F.lit(step_seconds)))).alias(time))
    grid = grid.select(*keys, time, *[F.lit(None).cast("double").alias(v) for v in values], F.lit(True).alias("_grid"))
    both = src.withColumn("_grid", F.lit(False)).unionByName(grid)
    w = Window.partitionBy(*keys).orderBy(F.unix_seconds(time)).rangeBetween(-limit * step_seconds, 0)
    carried = [F.last(F.col(v), ignorenulls=True).over(w).alias(v) for v in values]
    out = both.select(*keys, time, "_grid", *carried)
    return out.where(F.col("_grid")).drop("_grid")


def inject_holdout(truth: DataFrame, spec: SeriesSpec, value: str, start: datetime, n: int) -> DataFrame:
    """Blank ``n`` consecutive grid rows from the first time >= ``start`` in every series (value fault).

    A series takes part only if the blanked rows and the rows just before
    and after are all observed in the truth; a holdout longer than the
    series is rejected by the same test.  Adds ``_hold``, ``_part``,
    ``_pos`` and ``faulted``.
    """
    w = _w(spec)
    wall = _wall(spec)
    d = truth.withColumn("_idx", F.row_number().over(w))
    d = d.withColumn("_first", F.min(F.when(F.col(spec.time) >= F.lit(start), F.col("_idx"))).over(wall))
    hold = (F.col("_idx") >= F.col("_first")) & (F.col("_idx") < F.col("_first") + n)
    ctx = (F.col("_idx") >= F.col("_first") - 1) & (F.col("_idx") <= F.col("_first") + n)
    d = d.withColumn("_hold", F.coalesce(hold, F.lit(False)))
    d = d.withColumn("_ctx_ok", F.count_if(F.coalesce(ctx, F.lit(False)) & F.col(value).isNotNull()).over(wall))
    part = (F.col("_first") > 1) & (F.col("_ctx_ok") == n + 2)
    d = d.withColumn("_part", F.coalesce(part, F.lit(False)))
    d = d.withColumn("faulted", F.when(F.col("_hold"), F.lit(None).cast("double")).otherwise(F.col(value)))
    return d.withColumn("_pos", F.col("_idx") - 1).withColumn("_regular", F.lit(True)).drop("_ctx_ok", "_idx", "_first")


def holdout_fill(truth: DataFrame, spec: SeriesSpec, value: str, start: datetime, n: int, max_gap: int = 24) -> DataFrame:
    """Taking-part series with ``truth``, ``faulted`` and linearly refilled ``filled`` columns."""
    d = inject_holdout(truth.select(*spec.keys, spec.time, value), spec, value, start, n).where(F.col("_part"))
    d = d.withColumnRenamed(value, "truth")
    d = linear_fill_column(d, spec, "faulted", max_gap, out="filled")
    # linear_fill_column keeps the source column; restore the faulted values.
    return d


def fault_grids(held: DataFrame, spec: SeriesSpec, value: str) -> DataFrame:
    """The series of ``inject_holdout`` that take part, on their grids, once for each ``fault``.

    ``value_gap`` sets the held-out values to NULL, ``timestamp_gap`` removes
    their rows, which the grid then creates again.
    """
    faults = F.explode(F.when(F.col("_hold"), F.array(F.lit("value_gap"))).otherwise(F.array(F.lit("value_gap"), F.lit("timestamp_gap")))).alias("fault")
    rows = held.where("_part").select(*spec.keys, spec.time, F.col("faulted").alias(value), faults)
    return regularize(rows, SeriesSpec(spec.time, (*spec.keys, "fault"), (value,)))


def compare_fills(held: DataFrame, filled: dict[str, DataFrame], spec: SeriesSpec, value: str, n: int, by: Sequence[str]) -> DataFrame:
    """Errors of several fills at the same held-out points, pooled by the columns of ``by``, fault and method.

    ``filled`` maps each method to its output over ``fault_grids``.
    """
    points = held.where("_part and _hold").select(*spec.keys, spec.time, F.col(value).alias("truth"))
    points = points.select("*", F.explode(F.array(F.lit("value_gap"), F.lit("timestamp_gap"))).alias("fault"), F.lit(None).cast("double").alias("filled"))
    methods = F.array(*map(F.lit, filled))
    wanted = points.select("*", F.explode(methods).alias("method"))
    keys = [*spec.keys, "fault", "method", spec.time]
    found = None
    for method, frame in filled.items():
        own = frame.select(*spec.keys, "fault", F.lit(method).alias("method"), spec.time, F.lit(None).cast("double").alias("truth"), F.col(value).alias("filled"))
        found = own if found is None else found.unionByName(own)
    # A union and one grouping instead of a join: series keys may be NULL.
    times = held.where("_part and _hold").agg(F.min(spec.time).alias("_lo"), F.max(spec.time).alias("_hi"))
    near = found.crossJoin(F.broadcast(times)).where(F.col(spec.time).between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")
    both = near.unionByName(wanted).groupBy(*keys).agg(F.max("truth").alias("truth"), F.max("filled").alias("filled")).where("truth is not null")
    error = F.col("filled") - F.col("truth")
    return both.groupBy(*by, "fault", "method").agg(
        (F.count("*") / n).cast("long").alias("series"),
        F.count("filled").alias("compared"),
        F.count_if(F.col("filled").isNull()).alias("unfilled"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.max(F.abs(error)).alias("max_error"),
    )


def score_holdout(filled: DataFrame, spec: SeriesSpec, n: int) -> DataFrame:
    """Per series: compared points, MAE, RMSE, max error, MAPE % and pass flag over the holdout points."""
    h = filled.where(F.col("_hold"))
    err = F.col("filled") - F.col("truth")
    both = F.col("truth").isNotNull() & F.col("filled").isNotNull()
    return h.groupBy(*spec.keys).agg(
        F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(both, err * err))).alias("rmse"),
        F.max(F.when(both, F.abs(err))).alias("max_error"),
        F.avg(F.when(both & (F.abs(F.col("truth")) > 1e-12), F.abs(err) / F.abs(F.col("truth")) * 100)).alias("mape"),
        ((F.count_if(both) == n) & (F.count_if(F.col("filled").isNull()) == 0)).alias("passed"),
    )


def holdout_trace(filled: DataFrame, spec: SeriesSpec, value: str) -> DataFrame:
    """Long table of the truth, faulted and filled variants; ``was_filled`` marks refilled holdout points."""
    variants = F.array(
        F.struct(F.lit("truth").alias("variant"), F.col("truth").alias(value), F.lit(False).alias("was_filled")),
        F.struct(F.lit("faulted").alias("variant"), F.col("faulted").alias(value), F.lit(False).alias("was_filled")),
        F.struct(
            F.lit("filled").alias("variant"),
            F.col("filled").alias(value),
            (F.col("_hold") & F.col("filled").isNotNull()).alias("was_filled"),
        ),
    )
    return filled.select(*spec.keys, spec.time, F.inline(variants))

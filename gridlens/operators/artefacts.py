"""Detection of stretches already interpolated (straight lines) or frozen upstream.

The rolling R² of value against grid position over a centred window of
``window`` points is computed with Spark's ``regr_r2`` on a bounded row frame.
A constant window scores 1, or 0 when its level is under 1% of the series'
largest magnitude (so zeros at night are spared).  Edge rows take the score
of the nearest full window.  Runs of scores above the threshold qualify when
they are longer than one hour of points (at least 2) and reach 1% of the
magnitude, and are confirmed by length-dependent rules on the mean, spread
and minimum of their scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.gapfill import SeriesSpec, regularize


def rolling_r2(grid: DataFrame, spec: SeriesSpec, value: str, window: int = 7) -> DataFrame:
    half = window // 2
    w = Window.partitionBy(*spec.keys).orderBy(spec.time)
    frame = w.rowsBetween(-half, half)
    wall = Window.partitionBy(*spec.keys)
    d = grid.withColumn("_x", F.col("_pos").cast("double"))
    d = d.withColumn("_n", F.count(value).over(frame)).withColumn("_rows", F.count(F.lit(1)).over(frame))
    d = d.withColumn("_sd", F.stddev_pop(value).over(frame)).withColumn("_mean", F.avg(value).over(frame))
    d = d.withColumn("_r2raw", F.regr_r2(F.col(value), F.col("_x")).over(frame))
    d = d.withColumn("_mag", F.max(F.abs(F.col(value))).over(wall))
    constant_score = F.when(F.abs(F.col("_mean")) < 0.01 * F.col("_mag"), F.lit(0.0)).otherwise(F.lit(1.0))
    full = (F.col("_rows") == window) & (F.col("_n") >= 3)
    score = F.when(full, F.when(F.col("_sd") <= 1e-12, constant_score).otherwise(F.col("_r2raw")))
    d = d.withColumn("_r2full", score)
    ahead = F.first("_r2full", ignorenulls=True).over(w.rowsBetween(0, half))
    behind = F.last("_r2full", ignorenulls=True).over(w.rowsBetween(-half, 0))
    return d.withColumn("r2", F.coalesce(F.col("_r2full"), ahead, behind))


def flag_artefacts(df: DataFrame, spec: SeriesSpec, value: str, window: int = 7, threshold: float = 0.999, min_points: int = 3) -> DataFrame:
    """Confirmed artefact stretches per series: start, end, points and score statistics."""
    grid = regularize(df.select(spec.time, *spec.keys, value), SeriesSpec(spec.time, spec.keys, (value,)), min_points).where(F.col("_regular"))
    scored = rolling_r2(grid, spec, value, window)
    w = Window.partitionBy(*spec.keys).orderBy(spec.time)
    above = F.coalesce(F.col("r2") > threshold, F.lit(False))
    scored = scored.withColumn("_above", above)
    start = F.col("_above") & ~F.coalesce(F.lag("_above").over(w), F.lit(False))
    scored = scored.withColumn("_run", F.sum(start.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = scored.where(F.col("_above")).groupBy(*spec.keys, "_run").agg(
        F.min(spec.time).alias("start"),
        F.max(spec.time).alias("end"),
        F.count(F.lit(1)).alias("points"),
        F.avg("r2").alias("mean_r2"),
        F.stddev_pop("r2").alias("std_r2"),
        F.min("r2").alias("min_r2"),
        F.max(F.abs(F.col(value))).alias("_peak"),
        F.first("_mag").alias("_mag"),
        F.first("_step").alias("_step"),
    )
    least = F.greatest(F.lit(2.0), F.lit(3600.0 * 1_000_000) / F.col("_step") + 1)  # the points of one hour, both ends included
    n = F.col("points")
    confirmed = (
        F.when(n < 4, F.col("mean_r2") > 0.999)
        .when(n < 12, (F.col("mean_r2") > 0.9985) & (F.col("std_r2") < 0.003) & (F.col("min_r2") > 0.993))
        .when(n < 48, (F.col("mean_r2") > 0.998) & (F.col("std_r2") < 0.005))
        .otherwise(F.col("mean_r2") > 0.995)
    )
    qualifies = (n >= least) & (F.col("_peak") >= 0.01 * F.col("_mag")) & confirmed
    return runs.where(qualifies).select(*spec.keys, "start", "end", "points", "mean_r2", "std_r2", "min_r2")

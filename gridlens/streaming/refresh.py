"""Stream landed package rows and refill what they change in the series after every micro-batch.

A value changes fills only up to the next known values, and only gaps of at
most ``max_gap`` rows are filled.  So a batch changes its own time range and a
short ``reach`` around it, and no more of the stored table is read.  One thing
lies further away: a batch behind the end of its series (or before its start)
opens a gap whose rows belong to the grid.  The extent of every series, one
row each, is kept as state for that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from gridlens.operators.gapfill import SeriesSpec, fill_linear
from gridlens.sources.stored import StoredTable, read_or_empty


def _by_series(rows: DataFrame, ranges: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """The rows with the other columns of ``ranges`` for their series; NULL keys match each other."""
    named = ranges.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    return rows.join(named, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], how).drop(*[f"_of_{k}" for k in keys])


class FillRefresh:
    """Keeps the linearly filled grid of all series in step with a stored table.

    ``prepare`` turns the table's rows into those of the series.  ``reach`` is
    at least ``max_gap + 1`` steps of the coarsest series.  The stored fills
    and the state lie in ``folder``.
    """

    def __init__(self, table: StoredTable, folder: str, spec: SeriesSpec, prepare: Callable[[DataFrame], DataFrame], max_gap: int = 24, reach: timedelta = timedelta(hours=25)):
        self.table, self.folder, self.spec, self.prepare, self.max_gap, self.reach = table, folder.rstrip("/"), spec, prepare, max_gap, reach
        own = prepare(table.read()).schema
        columns = [own[c] for c in (*spec.keys, spec.time, *spec.values)]
        schema = StructType(columns).add("created_row", "boolean").add("filled_columns", "string").add("batch_id", "long")
        self.fills = StoredTable(table.spark, f"{self.folder}/filled", schema, [*spec.keys, spec.time], spec.time, "batch_id")
        self.extents = StructType([own[k] for k in spec.keys]).add("first", TimestampType()).add("last", TimestampType()).add("batch", LongType())

    def _extents_before(self, batch_id: int) -> DataFrame:
        """First and last time of every series as the previous batch left them, also when a batch is replayed."""
        known = read_or_empty(self.table.spark, f"{self.folder}/extents", self.extents).where(F.col("batch") < batch_id)
        return known.where(F.col("batch") == F.lit(known.agg(F.max("batch")).first()[0])).drop("batch")

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Fill again what a batch, which the table has merged already, may have changed."""
        spec, time, reach = self.spec, F.col(self.spec.time), F.make_dt_interval(secs=F.lit(int(self.reach.total_seconds())))
        own = self.prepare(batch).where(time.isNotNull()).groupBy(*spec.keys).agg(F.min(time).alias("first"), F.max(time).alias("last"))
        before = self._extents_before(batch_id)
        both = own.unionByName(before).groupBy(*spec.keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))
        both.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/extents/batch={batch_id}")

        known = before.select(*spec.keys, F.col("first").alias("_first"), F.col("last").alias("_last"))
        begun = F.when(F.col("_last") - F.col("_first") <= reach, F.col("_first"))  # a series that has just begun is filled from its start
        ranges = _by_series(own, known, spec.keys, "left").select(
            *spec.keys, (F.least("first", "_last", begun) - reach).alias("_lo"), (F.greatest("last", "_first") + reach).alias("_hi")
        ).persist()
        low, high = ranges.agg(F.min("_lo"), F.max("_hi")).first()
        if low is not None:
            rows = self.prepare(self.table.read(low - self.reach, high + self.reach))
            window = _by_series(rows, ranges, spec.keys).where(time.between(F.col("_lo") - reach, F.col("_hi") + reach))
            filled = fill_linear(window.select(spec.time, *spec.keys, *spec.values), spec, self.max_gap)
            changed = _by_series(filled, ranges, spec.keys).where(time.between(F.col("_lo"), F.col("_hi")))
            self.fills.merge(changed.withColumn("batch_id", F.lit(batch_id).cast("long")))
        ranges.unpersist()

    def read(self) -> DataFrame:
        """The filled grid of all series."""
        return self.fills.read()

"""Stored current tables: one row per natural key, in Parquet files by month.

A load merges its batch into the months that the batch has rows of, and
rewrites only those that it changes (Spark's dynamic partition overwrite).
The newest update of a key wins whichever batch brought it, so loading a
batch again, or batches in another order, ends with the same table.  Every
load leaves a row with the table's update-time watermark, from which the next
run resumes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from gridlens.operators import revisions

#: Partition column: the UTC month as a number such as 202511.
MONTH = "_month"

#: False in the rows that keep a month in place whose last row was replaced by nothing.
ROW = "_row"

#: Rows that one task of a merge sorts and writes as one file, about.
PART_ROWS = 500_000

LOADS = "loaded_at timestamp, watermark timestamp, months array<int>"


def month_of(time: Column | str) -> Column:
    return F.year(time) * 100 + F.month(time)


def month_number(time: datetime) -> int:
    """The UTC month of a time; one without a zone is local, as Spark returns and takes it."""
    utc = time.astimezone(timezone.utc)
    return utc.year * 100 + utc.month


def _in_months(months: Iterable[int | None]) -> Column:
    """Whether a row lies in one of the months; None stands for rows without a time."""
    return F.coalesce(F.col(MONTH), F.lit(0)).isin([m or 0 for m in months])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files of a folder; none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class StoredTable:
    """A table with the columns of ``schema`` in ``folder``; ``time`` names the column that decides a row's month."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str], time: str = "ts", order: str = "update_time"):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.keys, self.time, self.order = list(keys), time, order

    def _stored(self) -> DataFrame:
        schema = StructType([*(f for f in self.schema.fields)]).add(ROW, BooleanType()).add(MONTH, IntegerType())
        return read_or_empty(self.spark, f"{self.folder}/rows", schema)

    def read(self, lo: datetime | None = None, hi: datetime | None = None) -> DataFrame:
        """The current rows, of months from ``lo`` to ``hi`` only if these are given; both bounds are included."""
        rows, time = self._stored().where(ROW), F.col(self.time)
        if lo is not None:
            rows = rows.where((F.col(MONTH) >= month_number(lo)) & (time >= F.lit(lo)))
        if hi is not None:
            rows = rows.where((F.col(MONTH) <= month_number(hi)) & (time <= F.lit(hi)))
        return rows.select(*self.schema.names)

    def read_months(self, months: Sequence[int]) -> DataFrame:
        """The current rows of some months, given as numbers such as 202511."""
        return self._stored().where(F.col(ROW) & F.col(MONTH).isin(list(months))).select(*self.schema.names)

    def watermark(self) -> datetime | None:
        """The greatest update time of all loads so far."""
        return self.loads().agg(F.max("watermark")).first()[0]

    def loads(self) -> DataFrame:
        """One row for each load that changed something, with the months it rewrote."""
        return read_or_empty(self.spark, f"{self.folder}/loads", LOADS)

    def _write(self, rows: DataFrame) -> None:
        # Spark joins small files of a month and splits large ones.
        self._save(rows.hint("rebalance", MONTH))

    def _save(self, rows: DataFrame) -> None:
        rows.select(*self.schema.names, ROW, MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(f"{self.folder}/rows")

    def _record(self, watermark: datetime | None, months: list[int | None]) -> None:
        row = (datetime.now(timezone.utc), watermark, sorted(m for m in months if m is not None))
        self.spark.createDataFrame([row], LOADS).coalesce(1).write.mode("append").parquet(f"{self.folder}/loads")

    def compare(self, batch: DataFrame) -> DataFrame:
        """One row about a batch before it is merged: its rows, the keys that the table lacks and those it has, and its first and last time."""
        keys = [F.col(k).alias(f"_of_{i}") for i, k in enumerate(self.keys)]
        stored = self.read().select(*keys).withColumn("_known", F.lit(True))
        incoming = batch.groupBy(*self.keys).agg(F.count("*").alias("_rows"), F.min(self.time).alias("_first"), F.max(self.time).alias("_last"))
        joined = incoming.join(stored, [F.col(k).eqNullSafe(F.col(f"_of_{i}")) for i, k in enumerate(self.keys)], "left")
        return joined.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("batch_rows"), F.count_if(F.col("_known").isNull()).alias("inserted"), F.count_if("_known").alias("updated"),
            F.min("_first").alias("changed_from"), F.max("_last").alias("changed_to"),
        )

    def merge(self, batch: DataFrame) -> list[int | None]:
        """Upsert a batch; returns the months that it changed.

        The batch may repeat keys.  A row without a time lies in a month of its own (None).
        """
        rows = batch.select(*self.schema.names).withColumn(MONTH, month_of(self.time))
        about = [F.max(self.order).alias("newest"), F.count("*").alias("rows")]
        found = {row[MONTH]: row for row in rows.groupBy(MONTH).agg(*about).collect()}  # one row for each month
        if not found:
            return []
        stored = self._stored().where(F.col(ROW) & _in_months(found)).drop(ROW)
        held = {row[MONTH]: row for row in stored.groupBy(MONTH).agg(*about).collect()}
        sizes = {m: row.rows + (held[m].rows if m in held else 0) for m, row in found.items()}
        # A row newer than all that a month holds surely changes it; the other months are looked through first.
        unsure = [m for m, row in found.items() if m in held and (row.newest is None or held[m].newest is not None and row.newest <= held[m].newest)]
        changed = [m for m in found if m not in unsure]
        if unsure:
            # The last column breaks ties, so an equal row that is stored already stays and its month counts as unchanged.
            both = stored.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True))).where(_in_months(unsure))
            changed += [row[MONTH] for row in self._newest(both, sizes).where("_new").select(MONTH).distinct().collect()]
        if changed:
            both = (stored.unionByName(rows) if held else rows).where(_in_months(changed))
            self._save(self._newest(both, {m: sizes[m] for m in changed}).withColumn(ROW, F.lit(True)))
            newest = [row.newest for row in found.values() if isinstance(row.newest, datetime)]  # a table ordered by number has no watermark
            self._record(max(newest, default=None), changed)
        return changed

    def _newest(self, rows: DataFrame, sizes: dict[int | None, int]) -> DataFrame:
        """The newest row of each key, each month dealt by series to as many parts as its ``sizes`` ask for.

        The rows are dealt once: every part lies in one month, sorted and ready to be written as one file.
        """
        counts = {m or 0: -(-n // PART_ROWS) for m, n in sizes.items()}
        firsts = dict(zip(counts, accumulate(counts.values(), initial=0)))
        first, count = (F.element_at(F.create_map(*(F.lit(x) for pair in of.items() for x in pair)), F.coalesce(F.col(MONTH), F.lit(0))) for of in (firsts, counts))
        series = [k for k in self.keys if k != self.time] or self.keys
        dealt = rows.withColumn("_part", first + F.pmod(F.hash(*series), count)).repartitionById(sum(counts.values()), F.col("_part"))
        # One number that tells nearly all keys apart, series by series in order of time, spares the sort most comparisons of text.
        place = F.shiftleft(F.hash(*series).cast("long"), 32)
        if self.time in self.keys and series != self.keys:
            place += F.coalesce(F.unix_seconds(F.col(self.time).cast("timestamp")), F.lit(0))
        return revisions.dedupe(dealt.withColumn("_place", place), ["_place", MONTH, "_part", *self.keys], self.order).drop("_part", "_place")

    def replace_window(self, batch: DataFrame, scope: Column, lo: datetime, hi: datetime) -> None:
        """Replace the rows of ``scope`` from ``lo`` to ``hi`` (both included) by the batch, which lies inside; other months aren't touched."""
        first, last = (m // 100 * 12 + m % 100 - 1 for m in (month_number(lo), month_number(hi)))
        months = [m // 12 * 100 + m % 12 + 1 for m in range(first, last + 1)]
        stored = self.read_months(months)
        rows = revisions.replace_window(stored, batch, scope, lo, hi, self.time).withColumn(ROW, F.lit(True)).withColumn(MONTH, month_of(self.time))
        places = self.spark.createDataFrame([(m, False) for m in months], f"{MONTH} int, {ROW} boolean")
        self._write(rows.unionByName(places, allowMissingColumns=True))
        self._record(None, months)

"""Small helpers on DataFrames that the text operators share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.session import checkpoint_dir


def read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """A table of the folder, with the named columns only."""
    frame = spark.read.parquet(f"{root}/{table}.parquet")
    return frame.select(*columns) if columns else frame


def saved(frame: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def share(key: Column | str, parts: int) -> Column:
    """A number below ``parts`` that depends on the CRC-32 of the key's text: the usual way to set documents aside."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % parts


def sample(rows: DataFrame, group: str, size: int, key: str = "id", ranges_bits: int = 12) -> DataFrame:
    """At most ``size`` rows of each group: those whose key has the lowest hash.  Rows with a null group go.

    Rows are first counted by range of hashes.  So only ``size`` rows of a
    group and those of one more range are ever sorted together, however many it has.
    Groups are labels, hundreds at most: one row for each goes to every task.
    """
    order = F.xxhash64(key)
    part = F.shiftright(order, 64 - ranges_bits)
    counts = rows.groupBy(group, part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows")
    needed = counts.withColumn("_before", before).where(F.col("_before") < size).groupBy(group).agg(F.max("_part").alias("_last"))
    near = rows.join(F.broadcast(needed), group).where(part <= F.col("_last"))
    turn = F.row_number().over(Window.partitionBy(group).orderBy(order, key))
    return near.withColumn("_turn", turn).where(F.col("_turn") <= size).select(*rows.columns)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def written(frame: DataFrame) -> DataFrame:
    """The rows written as Parquet to a new folder in the shared checkpoint folder, and read again."""
    path = f"{checkpoint_dir(frame.sparkSession).rstrip('/')}/rows-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)

"""Access to the raw and current feed tables of one root folder.

``Feeds(spark, root)`` builds lazy DataFrames; nothing but a count of rows to
be dealt runs until an action.  The current table of a feed is its de-duplicated, newest-revision
view by natural key; derived shared frames (the day-ahead price spine, the
market context) are built once per job and reused by Catalyst's exchange
reuse when a plan references them twice.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import market
from gridlens.operators.revisions import dedupe
from gridlens.session import ensure_utc
from gridlens.sources.feeds import FEEDS, read_table
from gridlens.sources.stored import StoredTable


#: Rows that one task sorts, about.
TASK_ROWS = 1_000_000


def dealt(rows: DataFrame, count: int, *by: str) -> DataFrame:
    """Rows dealt by some columns; a large ``count`` of them goes to more tasks than the session's default, so that none grows with the table."""
    parts = count // TASK_ROWS
    return rows.repartition(parts, *by) if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows.repartition(*by)


class Feeds:
    """``since`` (inclusive) and ``until`` (exclusive) bound the time ``ts`` of every feed that has one, down to its scan.

    The time is part of those feeds' natural keys, so current tables of a
    bounded time equal the same part of the whole current tables.
    """

    def __init__(self, spark: SparkSession, root: str, since: datetime | None = None, until: datetime | None = None):
        self.spark = ensure_utc(spark)
        self.root = root
        self.since, self.until = since, until

    def raw(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.root, name)
        if name in FEEDS and "ts" in FEEDS[name].keys:
            rows = rows if self.since is None else rows.where(F.col("ts") >= F.lit(self.since))
            rows = rows if self.until is None else rows.where(F.col("ts") < F.lit(self.until))
        return rows

    def stored(self, name: str, folder: str) -> StoredTable:
        """The feed's stored current table in ``folder``."""
        feed = FEEDS[name]
        return StoredTable(self.spark, f"{folder.rstrip('/')}/{name}", self.raw(name).schema, feed.keys, feed.time, feed.order)

    def load_new(self, name: str, folder: str) -> StoredTable:
        """Merge the rows published since the last load into the stored table."""
        table = self.stored(name, folder)
        mark, rows = table.watermark(), self.raw(name)
        table.merge(rows if mark is None else rows.where(F.col(table.order) > F.lit(mark)))
        return table

    def current(self, name: str, columns: list[str] | None = None, by: str | None = None) -> DataFrame:
        """Newest revision per natural key; ``columns`` projects before the de-duplication.

        Projecting first keeps the Parquet scan pruned to the key, the
        update time and the columns a job uses (ties between different rows
        are broken by those columns only; the tables leave such ties open).
        With ``by``, one of the key's columns, rows are dealt by it alone and
        sorted by it first, so later steps by that column need no shuffle.
        """
        feed = FEEDS[name]
        df = self.raw(name)
        if columns is not None:
            keep = list(dict.fromkeys([*feed.keys, feed.order, *columns]))
            df = df.select(*keep)
        if by is None:
            return dedupe(df, feed.keys, feed.order)
        return dedupe(dealt(df, df.count(), by), [by, *(k for k in feed.keys if k != by)], feed.order)

    # Frequently used current views -------------------------------------------------
    @cached_property
    def prices(self) -> DataFrame:
        return self.current("price_rows", ["area_type_code", "map_code", "price"])

    @cached_property
    def generation_bzn(self) -> DataFrame:
        return self.current("generation_rows", ["map_code", "generation_mw", "consumption_mw"]).where(F.col("area_type_code") == "BZN")

    @cached_property
    def load_bzn(self) -> DataFrame:
        return self.current("load_rows", ["map_code", "load_mw"]).where(F.col("area_type_code") == "BZN")

    @property
    def load_actual_bzn(self) -> DataFrame:
        return self.load_bzn.where(F.col("dataset") == "actual")

    @property
    def load_day_ahead_bzn(self) -> DataFrame:
        return self.load_bzn.where(F.col("dataset") == "day_ahead")

    @cached_property
    def res_forecast_bzn(self) -> DataFrame:
        return self.current("res_forecast_rows", ["map_code", "day_ahead_mw", "intraday_mw", "current_mw"]).where(F.col("area_type_code") == "BZN")

    @cached_property
    def flows(self) -> DataFrame:
        return self.current("flow_rows", ["out_map_code", "in_map_code", "flow_mw"])

    @cached_property
    def capacities(self) -> DataFrame:
        return self.current("capacity_rows", ["out_map_code", "in_map_code", "capacity_mw"])

    @cached_property
    def outages(self) -> DataFrame:
        return self.current("outage_rows")

    @cached_property
    def day_ahead(self) -> DataFrame:
        return market.day_ahead_prices(self.prices)

    @cached_property
    def context(self) -> DataFrame:
        return market.market_context(self.day_ahead, self.load_actual_bzn, self.generation_bzn, self.flows)

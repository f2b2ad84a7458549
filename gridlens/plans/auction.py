"""Auction sheet jobs: number parsing, publication times, local time rules and interval import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans.feeds import Feeds
from gridlens.sources import auction


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    return auction.parse_numbers(Feeds(spark, root).raw("auction_cells"))


def publication_times(spark: SparkSession, root: str) -> DataFrame:
    return auction.publication_times(Feeds(spark, root).raw("auction_cells"))


def normalize_local_times(spark: SparkSession, root: str) -> DataFrame:
    return auction.normalize_local_times(Feeds(spark, root).raw("auction_cells"))


def auction_sheet_import(spark: SparkSession, root: str) -> DataFrame:
    return auction.auction_intervals(Feeds(spark, root).raw("auction_cells"))

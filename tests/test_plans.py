"""Physical-plan checks: native jobs stay in the JVM, never build cartesian products, and shuffle by their keys."""

import contextlib
import io
import re

import pytest

from gridlens.plans import  gapfill, loading, market, reshape, units


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_nested_loop_joins_only_against_one_row_frames(spark, small_root):
    plan = physical_plan(loading.split_increment(spark, small_root))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan
    # The broadcast side is the target's global maxima: one row, whatever the table size.
    assert "partial_max" in plan


def test_market_context_aggregates_before_joining(spark, small_root):
    plan = physical_plan(market.market_context(spark, small_root))
    assert plan.count("partial_avg") >= 3 and plan.count("partial_sum") >= 3


def test_linear_fill_shuffles_twice(spark, small_root):
    # Once by natural key (newest revision), once by series; every later window reuses the series partitioning.
    assert physical_plan(gapfill.fill_table_linear(spark, small_root)).count("Exchange hashpartitioning") == 2


def test_negative_blocks_reuse_the_window_partitioning(spark, small_root):
    # Natural key, price slot, then one shuffle by area shared by the window and both aggregations.
    assert physical_plan(market.negative_blocks(spark, small_root)).count("Exchange hashpartitioning") == 3


def test_market_context_joins_add_no_shuffle(spark, small_root):
    # Four sources, each de-duplicated (4) and aggregated per source time and per slot (7 in all): the three joins
    # onto the price spine add no exchange of their own.
    assert physical_plan(market.market_context(spark, small_root)).count("Exchange hashpartitioning") == 11


def test_unit_readings_are_dealt_by_unit_once(spark, small_root):
    # Newest revision and the reading before share one shuffle.
    plan = physical_plan(units.unit_operations(spark, small_root))
    assert "hashpartitioning(unit_code" in plan and not re.search(r"hashpartitioning\(ts#\d+, unit_code", plan)

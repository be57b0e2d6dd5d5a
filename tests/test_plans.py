"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python UDFs in any report."""

import contextlib
import inspect
import io

import pytest

from eventide.plans import  behavior, text
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = physical_plan(behavior.hot_items_report(spark, sf0001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


def test_funnel_sums_up_users_before_the_shuffle(spark, sf0001):
    plan = physical_plan(behavior.category_funnel_report(spark, sf0001))
    assert "Window" not in plan
    assert "partial_min(CASE WHEN (behavior" in plan

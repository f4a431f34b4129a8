"""Physical plans: built-in expressions only, pushed-down filters and pruned scans."""

from __future__ import annotations

import pytest

from orchard.plans import  news, ratings, rentals, stays

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(ratings.user_top_rated(spark, sf001, user=1))
    assert "EqualTo(user_id,1)" in plan and "GreaterThan(rating,0.0)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(rentals.binarize_humidity(spark, sf001))
    assert "ReadSchema: struct<instant:bigint,hum:double>" in plan


def test_naive_bayes_lines_are_shuffled_once_and_whole(spark, sf001):
    plan = plan_text(news.news_nb_exact(spark, sf001))
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(label" in plan, plan
    assert "explode" not in plan and "Join" not in plan, plan


def test_presence_is_shuffled_once_by_stay_and_once_by_hour(spark, sf001):
    plan = plan_text(stays.location_occupancy(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2, plan

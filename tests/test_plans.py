"""Shapes of the physical plans: what must never appear at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from changeyard.jobs import collections, reports
from changeyard.jobs import warehouse as jobs
from changeyard.jobs.common import classified_orders
from changeyard.plans.warehouse import settle


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    return {
        "classify": plan_text(settle(classified_orders(spark, small_dir))),
        "compact": plan_text(jobs.compact_changes_job(spark, small_dir)),
        "merge": plan_text(jobs.merge_orders_job(spark, small_dir)),
        "redeliveries": plan_text(reports.dedupe_redeliveries(spark, small_dir)),
        "tiers": plan_text(collections.update_tiers(spark, small_dir)),
        "reconcile": plan_text(collections.reconcile_warehouse(spark, small_dir)),
        "hot": plan_text(reports.hot_documents(spark, small_dir)),
    }


def test_no_cartesian_products(plans):
    for name, text in plans.items():
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name


def test_decode_is_the_only_python_step(plans):
    nodes = re.findall(r"^\(\d+\) (\w+)", plans["classify"], re.MULTILINE)
    assert nodes.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in nodes


def test_no_single_partition_exchange_over_data_rows(plans):
    for name in ("classify", "compact", "merge", "redeliveries", "tiers", "reconcile"):
        assert "SinglePartition" not in plans[name], name


def test_scan_reads_only_needed_columns(plans):
    text = plans["classify"]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,orders-cdc)]" in text
    assert "ReadSchema: struct<seq:bigint,topic:string,value:binary>" in text


def test_compaction_combines_before_the_shuffle(plans):
    text = plans["compact"]
    assert "partial_min_by" in text and "partial_max_by" in text

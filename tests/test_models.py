"""Learning tasks, scored on held-out data: later orders the models never saw."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ordersight.plans import jobs


def test_customer_segments(spark, sf_dir):
    seg = jobs.customer_segments(spark, sf_dir)
    rows = seg.collect()
    assert len({r.customer_unique_id for r in rows}) == len(rows) == jobs.sales_summary(spark, sf_dir).count()
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    means = seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()
    assert [r.m for r in means] == sorted((r.m for r in means), reverse=True)


def test_repeat_purchase_model_scores_only_later_first_buyers(spark, sf_dir):
    scored = jobs.repeat_purchase_model(spark, sf_dir)
    rows = scored.collect()
    assert rows and len({r.customer_unique_id for r in rows}) == len(rows)
    assert all(0.0 <= r.repeat_probability <= 1.0 and r.label in (0.0, 1.0) for r in rows)
    assert min(r.first_purchase for r in rows).year >= 2023

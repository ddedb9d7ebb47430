"""Physical plans of the batch jobs: no cartesian products, no nested-loop
joins, and filters pushed into the Parquet scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from reelcraft.plans import batch

JOBS = [name for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_joins(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(batch.movie_rating_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(movieId), IsNotNull(rating)]" in plan
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan

"""Physical plans: no Python in the hot path, no single-task windows, pruned scans."""

from __future__ import annotations

import pytest

from barsentry.operators.validation import validate_spot
from barsentry.plans import crosscheck_jobs
from barsentry.sources import feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_stays_in_the_jvm_and_distributed(spark, sf0001):
    plan = _plan(crosscheck_jobs.validate_spot(spark, sf0001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def _shuffles(node):
    """Columns and written rows of every shuffle of a plan that ran; reused shuffles count once."""
    name = node.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        yield from _shuffles(node.executedPlan())
    elif "QueryStage" in name:
        yield from _shuffles(node.plan())
    elif name == "Exchange":
        yield node.output().mkString(" "), node.metrics().apply("shuffleRecordsWritten").value()
    children = node.children()
    for i in range(children.size()):
        yield from _shuffles(children.apply(i))


@pytest.mark.parametrize("job", ["validate_spot", "validate_futures"])
def test_validation_moves_full_rows_three_times(spark, sf001, job):
    rows = getattr(crosscheck_jobs, job)(spark, sf001)
    n = len(rows.collect())
    full = [written for columns, written in _shuffles(rows._jdf.queryExecution().executedPlan()) if "high#" in columns]
    assert sum(written > n / 4 for written in full) <= 3
    assert sum(written for written in full if written <= n / 4) < n / 4  # the edges of blocks


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = crosscheck_jobs.basis_outliers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp,close:double>" in plan


def test_repeated_times_are_found_among_the_rows_shuffled_anyway(spark, sf0001):
    """A filter on one of two uses of the feed would make Spark collapse its copies twice."""
    reps = validate_spot(feeds.spot_bars(spark, sf0001)).reps
    plan = reps._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "isnotnull(timestamp" in line]

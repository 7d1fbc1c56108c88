"""Lines delivered many times: the same results as if every copy were a row of its own."""

from __future__ import annotations

from barsentry.operators import validation
from frames import futures, minute


def test_stale_rule_longer_than_the_kept_copies(spark):
    rows = [(minute(i), 100.0, 101.0, 99.0, 100.0) for i in range(3)]
    bars = futures(spark, rows)
    copies = bars
    for _ in range(19):
        copies = copies.unionByName(bars.filter("line_no = 3"))
    rules = validation.RepairRules(stale_rows=10)
    flagged = validation.validate_futures(copies, rules=rules).rows.filter("anomaly_code & 64 != 0").count()
    # 22 rows with one close: the first has no row before it, so the eleventh is the first with ten unchanged
    assert flagged == 12

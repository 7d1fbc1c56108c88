"""Findings on option rows that are stored only when their rule is on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsentry.functions import flags
from barsentry.operators.audits import chain_completeness
from barsentry.plans import analysis_jobs, crosscheck_jobs, warehouse_jobs
from barsentry.plans.feedset import FeedSet, OptionRules

STRIKE = ["symbol", "timestamp", "strike", "expiry"]


def incomplete(spark, folder):
    rows = FeedSet(spark, folder).options_validated
    return rows.join(chain_completeness(rows), STRIKE, "left_semi")


def parity(spark, folder):
    strikes = crosscheck_jobs.parity_options_outliers(spark, folder).select(*STRIKE).distinct()
    rows = FeedSet(spark, folder).options_validated.filter("side in ('CE', 'PE')")
    return rows.join(strikes, STRIKE, "left_semi")


@pytest.mark.parametrize("job, rule, bit, found", [
    ("invalid_contract_flags", "invalid_contracts", flags.INVALID_CONTRACT, analysis_jobs.invalid_contracts),
    ("incomplete_chain_flags", "incomplete_chains", flags.INVALID_CONTRACT, incomplete),
    ("parity_options_flags", "parity_outliers", flags.PARITY_OPTIONS, parity),
])
def test_only_the_bit_differs_when_a_rule_is_on(spark, sf001, job, rule, bit, found):
    flagged = getattr(warehouse_jobs, job)(spark, sf001)
    assert flagged.count() == found(spark, sf001).count() > 0
    on = warehouse_jobs.stores_of(spark, sf001, OptionRules(**{rule: True}))["options_store"]
    off = warehouse_jobs.stores_of(spark, sf001)["options_store"]
    has_bit = F.col("anomaly_code").bitwiseAND(F.lit(bit)) != 0
    assert on.filter(has_bit).exceptAll(flagged).count() == 0 and off.filter(has_bit).count() == 0
    cleared = on.withColumn("anomaly_code", F.col("anomaly_code").bitwiseAND(F.lit(~bit)).cast("int"))
    assert cleared.exceptAll(off).count() == 0 and off.exceptAll(cleared).count() == 0

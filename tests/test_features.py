"""Option figures and undone repairs, checked by plain Python. All quotes and bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

from pyspark.sql import functions as F

from barsentry.operators import features, validation
from barsentry.plans import stores
from frames import DAY, flat_spot, minute, options


def test_greeks_match_the_normal_distribution(spark):
    spot = validation.validate_spot(flat_spot(spark, [100.0, 100.5])).reps
    rows = [(minute(i), k, side, 1.0, 1.0, 1.0, 1.0) for i in (0, 1) for k in (1, 90, 100, 130) for side in ("CE", "PE")]
    odd = [(minute(0), 0, "CE", 1.0, 1.0, 1.0, 1.0), (minute(0), 100, "XX", 1.0, 1.0, 1.0, 1.0), (minute(9), 100, "CE", 1.0, 1.0, 1.0, 1.0)]
    quotes = validation.validate_options(options(spark, rows + odd))
    got = features.option_greeks(quotes, spot).collect()
    assert len(got) == len(rows) + len(odd)
    assert sum(r["delta"] is None and r["gamma"] is None and r["vega"] is None for r in got) == len(odd)
    norm = NormalDist()
    for r in got:
        if r["delta"] is None:
            continue
        s, k, v = r["spot_close"], r["strike"], r["iv"]
        end = dt.datetime(2025, 8, 28, 15, 30)
        t = (end - r["timestamp"].replace(tzinfo=None)).total_seconds() / (365 * 86400)
        d = (math.log(s / k) + (0.065 - 0.012 + v * v / 2) * t) / (v * math.sqrt(t))
        held = math.exp(-0.012 * t)
        assert abs(r["delta"] - held * (norm.cdf(d) - (r["side"] == "PE"))) < 1e-6
        assert math.isclose(r["gamma"], held * norm.pdf(d) / (s * v * math.sqrt(t)), rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(r["vega"], s * held * norm.pdf(d) * math.sqrt(t), rel_tol=1e-6, abs_tol=1e-12)


def test_undone_repairs_give_the_feed_prices(spark):
    closes = [100.0, 100.1, 130.0, 100.2, 100.1, 104.0, 104.1, 104.1]
    bars = flat_spot(spark, closes)
    bars = bars.unionByName(bars.filter(F.col("timestamp") == DAY + dt.timedelta(minutes=2)))  # a line delivered twice
    valid = validation.validate_spot(bars)
    day = F.to_date("timestamp")
    store = stores.conform(valid.rows.withColumn("trade_date", day), stores.SPOT_STORE)
    deleted = stores.conform(valid.audit.withColumn("trade_date", day), stores.SPOT_DELETED)
    assert store.filter(F.col("anomaly_code").bitwiseAND(F.lit(stores.REPAIRS)) != 0).count() > 2
    undone = stores.undo_repairs(store, deleted)
    prices = lambda df: sorted(map(tuple, df.select("timestamp", *[F.col(c).cast("float") for c in ("open", "high", "low", "close")]).collect()))
    assert prices(undone) == prices(bars)
    assert undone.filter(F.col("anomaly_code").bitwiseAND(F.lit(stores.REPAIRS)) != 0).count() == 0

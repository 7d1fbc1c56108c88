"""barsentry: market-data quality and point-in-time analytics on Spark.

The package turns raw market feeds (one-minute spot and futures bars,
five-minute option-chain snapshots, a volatility index and daily
institutional flows) into a validated, repaired and cross-checked
warehouse, and answers point-in-time lookups and audits over it.

Every operator is a plain function from DataFrames to a DataFrame, built
from Spark's own relational operators so that Catalyst plans it and the
work spreads over the cluster.

- ``barsentry.functions``: column expressions (anomaly bits, safe ratios).
- ``barsentry.sources``: feed tables, CSV feeds, session calendar, file digests.
- ``barsentry.operators``: validation, cross-market checks, analytics,
  audits and lookups.
- ``barsentry.plans``: whole jobs over a folder of feed tables, including
  the warehouse build.
- ``barsentry.streaming``: the same jobs over feeds read as streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

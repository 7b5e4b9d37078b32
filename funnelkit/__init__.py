"""funnelkit: multi-tenant conversion-funnel analytics as Spark DataFrame jobs.

Every report is a lazy ``DataFrame -> DataFrame`` transformation planned by
Catalyst, so the same code runs on a laptop and on a cluster. The building
blocks live in four sub-packages:

- ``funnelkit.sources``: table readers, upload parsing, the tenant store and
  file sinks.
- ``funnelkit.functions``: column expressions (rounding, guarded ratios,
  timestamp parsing) and distributed exact quantiles.
- ``funnelkit.operators``: the reports themselves (user rollup, funnels,
  segments, timing, cohorts, revenue, journeys, comparisons, models and
  scenarios).
- ``funnelkit.streaming``: Structured Streaming versions of the ingest and
  rollup jobs.

``funnelkit.plans`` wires them into named jobs that read a folder of Parquet
tables.
"""

from funnelkit.schema import DIMENSIONS, FLAGS, STAGES

__all__ = ["DIMENSIONS", "FLAGS", "STAGES"]

"""ridelens: customer-profiling features for ride-booking data, built on Spark.

Every public operator is a ``DataFrame -> DataFrame`` transformation written
with native Spark expressions, so the same code serves a campaign cohort of a
few hundred users or the whole user base on a cluster.

Sub-packages
------------
functions   column expressions: local time, booking rules, bands, scores
sources     declared schemas, table readers, wide CSV exports
operators   per-user features, referral graph, identity, reports, sketches
plans       composed jobs: whole-cohort profiles, ingestion, table refresh
streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

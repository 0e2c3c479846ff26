"""farelake: a Spark-native pipeline for metered taxi-trip feeds.

Landed monthly trip files are loaded once per (month, shard) batch into a raw
table partitioned by month label, cleaned by an ordered and configurable rule
set whose removals are audited, enriched with duration, cost-per-mile and
calendar columns, and summarised into reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the work is spread over the cluster.

Sub-packages:

* ``functions`` - column expressions (minute arithmetic, exact rounding).
* ``sources``   - reading landed files, manifest and lookup tables.
* ``operators`` - cleaning rules, derived columns, audits, profiles, sketches.
* ``plans``     - loading, reports, table storage and end-to-end runs.
* ``streaming`` - Structured Streaming versions of the load and reports.
* ``jobs``      - one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

"""Structured Streaming versions of the load, the audits and the reports.

* ``sources``     - the raw table and a landing folder read as file streams.
* ``aggregates``  - reports and the funnel kept up to date as state, the
                    quarantine sink and watermarked hourly windows.
* ``incremental`` - the landing-to-raw load run on every trigger, followed
                    by the clean-table rebuild and report export.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped and never counts a file twice.
"""

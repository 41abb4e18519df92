"""Windowed extracts of date-partitioned Parquet datasets, built on Spark DataFrames.

The package reads dated datasets by a day-key column, filters them to a time
window, writes single-file CSV exports with a hand-off manifest, and offers the
day, time and JSON helpers plus the finance reports that run over the same data.

Sub-packages:

* ``functions`` - column expressions: day keys, ISO times, JSON paths, windows.
* ``sources``   - dataset scans: whole, merged, declared, ranged, padded, by policy,
                  and type-drift tolerant.
* ``sinks``     - Parquet and single-file CSV writers, the manifest ledger.
* ``operators`` - DataFrame-to-DataFrame building blocks (dedupe, latest state,
                  as-of lookups, retry chains, range overlaps, audits).
* ``plans``     - end-to-end jobs over a lake root: exports and reports.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["catalog", "functions", "sources", "sinks", "operators", "plans", "streaming"]

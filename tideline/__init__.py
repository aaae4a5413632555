"""tideline: Spark jobs for the nightly data work of a property and casualty insurer.

The package turns landed policy files, policy history, billing feeds, claims,
status logs, referrals and agency snapshots into reporting tables, worklists,
billing-interface snapshots and reconciliation rows.  Every job is a function
from DataFrames to a DataFrame, so Catalyst plans each one as a whole.

Layout:

* ``sources``   - reading tables and fixed-width files, writing tables, extracts,
  versioned snapshots and landed files, reading a batch over JDBC.
* ``functions`` - column expressions (dates, money, text, check digits) and the
  same helpers as SQL functions, with a SQL table function for LATERAL use.
* ``operators`` - reusable building blocks: latest row per key, as-of join,
  sequence numbers, relational patterns (decision tables, NOT IN, interval,
  wildcard, fallback and waterfall joins), history (change detection, type-2
  dimensions, key registry, upsert, retention) and load reconciliation.
* ``plans``     - the named jobs, one function per job, and the staged nightly runs.
* ``streaming`` - Structured Streaming forms of the batch-driven loads.

``python -m tideline <module>.<job> <tables_dir> <out_path>`` runs one job.
"""

__all__ = ["session"]

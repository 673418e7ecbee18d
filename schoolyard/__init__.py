"""Spark jobs for a peer-review school: reports, data-quality checks, review
workflows, the points ledger and streaming upkeep, over ten typed tables.

Modules:

- ``sources``: declared schemas, table loading, CSV import/export, snapshots.
- ``functions``: column expressions shared by the jobs (task blocks, times).
- ``operators``: reusable distributed building blocks (dense ids, ordered
  scans, graph closures, integrity rules, the ledger, review workflows).
- ``plans``: the analytical reports and activity views built from them.
- ``streaming``: Structured Streaming jobs that keep results current.
- ``jobs``: one entry point per job, taking ``(spark, folder)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]

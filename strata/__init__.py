"""strata: layered (Bronze / Silver / Gold) literacy-indicator pipelines on Spark.

The package is organised by role:

* ``functions``  - Column expressions and aggregate measures (no I/O).
* ``operators``  - DataFrame -> DataFrame building blocks: cleaning, relational
  helpers, data-quality checks and profiling.
* ``sources``    - landing-file readers and the layered table store (``Lake``).
* ``streaming``  - message decoding, quarantine, publishing and the streaming jobs.
* ``plans``      - the literacy pipeline itself: Silver and Gold tables, audits,
  diagnostics, reports, models and the full refresh.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

"""reelstat: analytics for rated film catalogues and their web front end, on Spark.

Subpackages:

* :mod:`reelstat.sources` — Parquet tables, CSV files and CSV text in a column.
* :mod:`reelstat.functions` — scalar and exact-rounding column functions.
* :mod:`reelstat.operators` — relational, cleaning, profiling, list, quantile and score operators.
* :mod:`reelstat.plans` — the film cleanings, analyses and end-to-end reports.
* :mod:`reelstat.streaming` — the visit counter over a request log, batch or stream.
* :mod:`reelstat.jobs` — ready-to-run jobs taking a session and a table folder.
"""

__version__ = "0.1.0"

"""Predefined jobs. Each takes a Spark session and a ``Source``, and returns a DataFrame.

Jobs that write take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A source given as a path is never modified. Given a ``Namespace`` and no
``output_dir``, the jobs that edit recipients or load the feed commit to it for the next run.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB reference queries, named after
the jobs in upper case. The tests compare each job's output with its reference query.
"""

from datetime import UTC, datetime

# Jobs never read the system clock, so their results are reproducible. They use this run time
# when none is given.
DEFAULT_RUN_TIME = datetime(2025, 4, 1, 7, tzinfo=UTC)

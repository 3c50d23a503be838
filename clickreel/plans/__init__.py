"""Ready-to-run queries over a dataset directory.

Each is a function of ``(spark, data_dir)`` that composes sources, operators and jobs and returns a
DataFrame. Queries that write tables take an optional ``out`` directory, which defaults to a new
one under ``spark.checkpoint.dir``. Each output directory belongs to a single query. Reruns are
idempotent: they resume interrupted work without double counting. If the data or settings change,
the query either recomputes its result or raises `ChangedLoadError`; it never returns stale data.

The ``*_sql`` modules define equivalent queries in DuckDB SQL, which the tests use as reference
implementations.
"""

"""Spark jobs, grouped by subject area.

Each module contains DataFrame transformations and the jobs that apply them to the raw tables in a
data directory. A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that
write tables also take ``out_dir``, and jobs that map organisations to areas also take
``bridge_dir``, the output directory of an earlier ``org_area_bridge`` run.

The ``.sql`` file named after each job is a reference implementation in plain DuckDB SQL, used by the tests.
"""

"""Jobs and reports built from the operators.

Each has two entry points. One takes DataFrames or paths and is intended for production code. The
other takes ``(spark, data_dir)`` and runs the first on a directory of raw tables, writing any
output to scratch storage. Each package's ``sql`` module provides independent reference
implementations in DuckDB SQL for the tests.
"""

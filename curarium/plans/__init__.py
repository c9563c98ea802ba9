"""Runnable jobs, with one package per domain. Each job connects sources, operators and sinks.

A job takes a SparkSession and a directory of input tables, and returns its main result. Jobs that
write output also take an output directory, where they publish a new version; if it is omitted, they
write to the shared scratch directory. A ``.sql`` file next to a job holds the equivalent DuckDB query,
used to cross-check the result.
"""

"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries pass the tables in `holdfast.sources.tables` to the operators and jobs, with default
settings. Those that run a job give it a new scratch directory for its output. Each module has a
matching `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

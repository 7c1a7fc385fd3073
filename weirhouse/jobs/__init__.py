"""Prebuilt jobs, organised into one package per domain.

In each package, ``queries`` runs the jobs on a directory of Parquet tables and returns their results, and
``expected_sql`` defines the equivalent DuckDB SQL that the tests compare against.
"""

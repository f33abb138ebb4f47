"""Predefined queries that run each job and analysis against a folder of input tables.

Each function takes ``(spark, folder)``, uses the standard reporting periods and returns a
DataFrame. Any output is written to a new scratch folder. Each module has a matching ``*_sql``
module with reference queries in DuckDB SQL, and the tests check that their results match.
"""

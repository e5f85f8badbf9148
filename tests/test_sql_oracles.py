"""Queries with a plain SQL statement are compared row for row with DuckDB."""

import math
import os

import duckdb
import pytest
TABLES = ("features", "feature_edits", "boundaries", "borders", "layer_catalog", "grids")


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def test_boundary_tables_from_catalog(spark, data_dir):
    from cobertura.operators.layers import boundary_tables

    root = os.path.join(data_dir, "sf0.001")
    got = sorted(tuple(r) for r in boundary_tables(spark.read.parquet(f"{root}/layer_catalog.parquet")).collect())
    expected = sorted(duckdb.sql(f"""
        SELECT DISTINCT table_schema, table_name FROM '{root}/layer_catalog.parquet'
        WHERE table_catalog = 'boundaries' AND table_type = 'BASE TABLE'
          AND table_name NOT IN ('spatial_ref_sys', 'geometry_columns', 'geography_columns')
          AND table_name NOT ILIKE '%_loi%'""").fetchall())
    assert got == expected and got

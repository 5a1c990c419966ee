"""The warehouse builders over whole landing tables, against the Python model."""

from __future__ import annotations

import os

import duckdb
import pytest

from receiptwise.plans import load

from . import load_model
from .compare import assert_same_rows, norm
from .conftest import data_dir

LINES = "file_path string, line_no bigint, line string"


def _rows(folder: str):
    path = os.path.join(folder, "landing_lines.parquet")
    return duckdb.connect().execute(f"SELECT file_path, line_no, line FROM read_parquet('{path}')").fetchall()


def _spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _model_rows(rows):
    return [tuple(norm(x) for x in r) for r in rows]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_builders_match_model(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    rows = _rows(folder)
    landing = spark.createDataFrame(rows, LINES)
    assert_same_rows(_spark_rows(load.build_dim_user(landing)), _model_rows(load_model.dim_user(rows)))
    assert_same_rows(_spark_rows(load.build_dim_brand(landing)), _model_rows(load_model.dim_brand(rows)))
    assert_same_rows(_spark_rows(load.build_dim_cpg(landing)), _model_rows(load_model.dim_cpg(rows)))
    assert_same_rows(_spark_rows(load.build_fact_receipt(landing)), _model_rows(load_model.fact_receipt(rows)))
    brands = spark.read.parquet(os.path.join(folder, "dim_brand.parquet"))
    brand_rows = [(r["brand_id"], r["barcode"]) for r in brands.select("brand_id", "barcode").collect()]
    assert_same_rows(
        _spark_rows(load.build_fact_receipt_item(landing, brands)),
        _model_rows(load_model.fact_receipt_item(rows, brand_rows)),
    )

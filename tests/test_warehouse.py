"""Tests for the full warehouse build and the end-to-end pipeline from the feeds."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridledger.plans.end_to_end import feeds_to_marts
from gridledger.plans.warehouse import warehouse_build
from gridledger.reports.overview import price_kpis
from gridledger.sources.tables import InvalidInputError
from tests.tables import write_tables


def test_build_fails_on_source_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"rate": ["11.2"]}), f"{data_dir}/fx_rates_raw.parquet/000.parquet"
    )
    with pytest.raises(
        InvalidInputError, match="base should be string but is missing.*but is string"
    ):
        warehouse_build(spark, data_dir)

"""Partitioning and sort order for raw tables, facts and marts, shared by all writers."""

from typing import Any

from pyspark.sql import functions as F

from gridledger.functions.text import period_start
from gridledger.functions.times import utc_day

# Large tables are partitioned using this timestamp's UTC date; each file is sorted by timestamp.
TIMESTAMP_COLUMNS = {
    "generation_raw": "datetime",
    "prices_raw": "datetime",
    "fct_generation": "generation_datetime_utc",
    "fct_generation_incremental": "generation_datetime_utc",
    "fct_prices": "prices_datetime_utc",
    "fct_prices_incremental": "prices_datetime_utc",
    "fct_energy_market_hourly": "generation_datetime_utc",
}


def get_table_layout(name: str) -> dict[str, Any]:
    """Return the `StoredTable` layout options for the named table. Most tables have none."""
    if name in TIMESTAMP_COLUMNS:
        return {
            "day": utc_day(TIMESTAMP_COLUMNS[name]),
            "order": [TIMESTAMP_COLUMNS[name]],
        }
    yearly_date_columns = {
        "fx_rates_raw": F.col("rate_date"),
        "ipi_raw": period_start(F.col("period")),
        "mart_industrial_energy_correlation": F.col("observation_month"),
    }
    return (
        {"day": yearly_date_columns[name], "grain": "year"}
        if name in yearly_date_columns
        else {}
    )

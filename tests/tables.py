"""Helpers for writing small input tables in tests."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridledger.sources.schemas import SCHEMAS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Rows = Sequence[Mapping | tuple]


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def as_dicts(table_name: str, rows: Rows) -> list[dict]:
    columns = SCHEMAS[table_name].names
    return [
        dict(zip(columns, row)) if isinstance(row, tuple) else dict(row) for row in rows
    ]


def append_input_file(data_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        as_dicts(table_name, rows), to_arrow_schema(SCHEMAS[table_name])
    )
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet")


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)

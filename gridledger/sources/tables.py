"""Batch and streaming readers for the inputs in a data folder.

Each input is a single file or a folder of files at `<data_dir>/<name>.parquet`. The `raw` layer
written by the load jobs is also a valid data folder for every model and report. Streaming jobs
can't use it, because they require an append-only file source.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.documents import allow_duplicate_keys
from gridledger.sinks.files import Location
from gridledger.sinks.table import StoredTable
from gridledger.sources.schemas import RAW_TABLE_SCHEMAS, SCHEMAS


class InvalidInputError(ValueError):
    """Raised when an input is missing or invalid. The message names the input and the reason."""


def _resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).exists():
        raise InvalidInputError(f"{path} doesn't exist")
    return path


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = f"{data_dir}/{name}"
    return (
        Location(spark, f"{path}.parquet").exists()
        or StoredTable(spark, path).version > 0
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: Collection[int] | None = None
) -> DataFrame:
    """Read an input with its declared schema.

    For raw tables written by the load jobs, the date keys in `days` are used for partition pruning.
    Rows aren't filtered, so the result may include other days.
    """
    allow_duplicate_keys(spark)
    table = StoredTable(spark, f"{data_dir}/{name}", SCHEMAS[name])
    if table.version:
        return table.read(days if name in RAW_TABLE_SCHEMAS else None)
    return spark.read.schema(SCHEMAS[name]).parquet(
        _resolve_input_path(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input as a file stream with its declared schema."""
    allow_duplicate_keys(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    # Spark would otherwise skip a new file whose modification time is over a week old.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a folder or a glob. This glob also matches a single file.
    folder, _, basename = _resolve_input_path(spark, data_dir, name).rpartition("/")
    return reader.parquet(f"{folder}/{{{basename}}}")


def check_schemas(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise if a declared column is missing or mistyped; a missing one would be read as nulls."""
    errors = []
    for name in names:
        table = StoredTable(spark, f"{data_dir}/{name}")
        if table.version:
            dtypes = dict(table.read().dtypes)
        else:
            dtypes = dict(
                spark.read.parquet(_resolve_input_path(spark, data_dir, name)).dtypes
            )
        for column in SCHEMAS[name]:
            expected = column.dataType.simpleString()
            actual = dtypes.get(column.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{column.name} should be {expected} but is {actual}"
                )
    if errors:
        raise InvalidInputError("; ".join(errors))


def deduplicate_responses(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a feed by `response_id`. Redelivered responses are exact duplicates."""
    return feed_df.dropDuplicates(["response_id"])

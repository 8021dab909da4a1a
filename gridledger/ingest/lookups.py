"""Ingestion of the manually maintained CSV lookups for zones, production types and sectors."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.session import run_concurrently
from gridledger.sinks.store import Store
from gridledger.sources.schemas import LOOKUP_SCHEMAS

# Spreadsheet-style CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a lookup's CSV file or directory.

    Empty strings become null, and records without a code are dropped. The read fails if the header
    or a value doesn't match the schema.
    """
    schema = LOOKUP_SCHEMAS[name]
    records = spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_DIALECT,
    )
    return records.replace("", None).dropna(subset=schema.names[0])


def import_lookup(store: Store, name: str, path: str) -> DataFrame:
    """Overwrite a raw-layer lookup table with the records from its CSV file."""
    return store.publish("raw", name, read_lookup_csv(store.spark, name, path))


def union_lookups(lookups: dict[str, DataFrame]) -> DataFrame:
    """Union all lookups into one DataFrame, tagging each record with its `lookup_name`."""
    column_renames = {"zone_name": "name", "display_name": "name"}
    tagged_lookups = (
        lookup.withColumnsRenamed({lookup.columns[0]: "code", **column_renames}).select(
            F.lit(name).alias("lookup_name"), "*"
        )
        for name, lookup in lookups.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_lookups
    )


def import_lookup_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `<data_dir>/<lookup>.csv` into each of the three lookup tables."""
    store = Store(spark, out_dir)
    tasks = [
        partial(import_lookup, store, name, f"{data_dir}/{name}.csv")
        for name in LOOKUP_SCHEMAS
    ]
    return union_lookups(dict(zip(LOOKUP_SCHEMAS, run_concurrently(spark, tasks))))

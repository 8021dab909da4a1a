"""Idempotency checks for the loads that write the raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.ingest.loads import REPLACING_LOADS
from gridledger.operators.compare import compare_rows
from gridledger.session import run_concurrently
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable
from gridledger.sources.schemas import PRICE_KEY


def compare_versions(first: StoredTable, second: StoredTable) -> DataFrame:
    """Compare two versions of a table. Partitions with unchanged files are counted, not diffed."""
    changed_days = second.days_changed_since(first.version)
    row_counts = {
        name: table.read().agg(F.count("*")).scalar()
        for name, table in {"rows_first": first, "rows_second": second}.items()
    }
    slice_key = PRICE_KEY if set(PRICE_KEY) <= set(first.schema.names) else ()
    return compare_rows(
        first.read(changed_days), second.read(changed_days), slice_key
    ).withColumns(row_counts)


def reload_idempotency_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every load, force a full reload of its feed, and count the rows removed and added.

    Rows that no load ever replaces, such as points outside every window, are reported as added.
    The loads write to copies in a new directory, so the warehouse's raw tables are unaffected.
    """
    sandbox_store = Store(
        spark, Store(spark, out_dir).new_folder("scenarios", "reload")
    )

    def reload_and_compare(job: str) -> DataFrame:
        first = REPLACING_LOADS[job].run(sandbox_store, data_dir)
        second = REPLACING_LOADS[job].run(sandbox_store, data_dir, force=True)
        return compare_versions(first, second).select(F.lit(job).alias("job"), "*")

    comparisons = run_concurrently(
        spark, [partial(reload_and_compare, job) for job in REPLACING_LOADS]
    )
    return reduce(DataFrame.unionByName, comparisons)

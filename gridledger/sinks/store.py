"""A job's output folder, organized by layer and table name."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridledger.sinks.files import TemporaryFolder, unique_name
from gridledger.sinks.layouts import get_table_layout
from gridledger.sinks.scratch import get_shared_folder
from gridledger.sinks.table import StoredTable


class Store:
    """A collection of tables stored under `<root>/<layer>/<name>`.

    A job resumes from the state in its store. Without a `root`, the job is a dry run against an
    empty temporary store in the cluster's shared folder, which is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or TemporaryFolder(spark, get_shared_folder(spark)).path

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_folder(self, layer: str, name: str) -> str:
        """Return a unique path for non-table files that must not overwrite earlier output."""
        return self.path(layer, unique_name(name))

    def table(self, layer: str, name: str, **options: Any) -> StoredTable:
        return StoredTable(
            self.spark, self.path(layer, name), **get_table_layout(name) | options
        )

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(layer, name)
        table.overwrite(table.gather(df))
        return table.read()

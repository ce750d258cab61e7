"""Stored tables and published results, kept in the session catalog.

A ``Warehouse`` is a root folder plus the namespaces (catalog databases) that
live under it: ``raw``, ``staging``, ``history`` (past states of the dimensions),
``warehouse`` (the campaign-day fact), ``intermediate`` (views), ``marts_marketing``
and ``marts_product``.  SQL and BI
clients read all of them by name.

A stored table is a view of its newest version.  Each full replacement writes a
version of its own, as Parquet files in a folder of its own, and then points the
view at it in one catalog change.  So a run that stops at any moment leaves the
old rows or the new ones, in full.  Appends and dynamic overwrites of chosen
partitions change the newest version in place.  The files of earlier versions
are left to the folder's expiry rules.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.ids import shuffled
from adpulse.session import COMPRESSION, join_path, setting, spread_partitioned_writes

RAW = "raw"
STAGING = "staging"
WAREHOUSE = "warehouse"
HISTORY = "history"
INTERMEDIATE = "intermediate"
MARTS_MARKETING = "marts_marketing"
MARTS_PRODUCT = "marts_product"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_VERSION = re.compile(r"\.`(\w+__[0-9a-f]{16})`\s*$")


class Warehouse:
    """Tables of one deployment, rooted at a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, namespace: str) -> str:
        """Catalog database of a namespace, created under the root if absent."""
        db = f"{self.prefix}{namespace}"
        if not self.spark.catalog.databaseExists(db):
            location = join_path(self.root, namespace)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{location}'")
        return db

    def name(self, namespace: str, table: str) -> str:
        return f"{_quote(self.database(namespace))}.{_quote(table)}"

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(namespace)}.{table}")

    def register_external(self, namespace: str, table: str, path: str, ddl: str) -> DataFrame:
        """Name existing Parquet files as a table of the namespace, without copying them."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(namespace, table)} ({ddl}) "
                       f"USING parquet LOCATION '{path}'")
        return self.read(namespace, table)

    def read(self, namespace: str, table: str) -> DataFrame:
        """The table as stored now.

        Writes made from another session (a streaming micro-batch runs in a
        session of its own) do not reach this session's cached file listing,
        so the listing is refreshed first.
        """
        self.spark.catalog.refreshTable(self.name(namespace, self._version(namespace, table)))
        return self.spark.table(self.name(namespace, table))

    def read_if_exists(self, namespace: str, table: str) -> DataFrame | None:
        return self.read(namespace, table) if self.exists(namespace, table) else None

    def replace(self, df: DataFrame, namespace: str, table: str, *,
                partition_by: list[str] | None = None, gather: bool = True) -> DataFrame:
        """Replace a table's contents in full and return the stored table.

        ``df`` may read the table it replaces, and may have other columns.  Readers
        see the old contents until the new ones are complete.  ``gather`` brings the
        rows of a partition together first, which ``df`` may have done already.
        """
        columns = df.columns
        if partition_by and gather:
            # Few files per partition value; adaptive execution splits a
            # partition value that holds too many rows over several tasks.
            df = shuffled(df, *partition_by, rebalance=True)
        version = f"{table}__{time.time_ns():016x}"
        writer = df.write.format("parquet").options(
            path=join_path(self.root, namespace, version), compression=COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with spread_partitioned_writes(self.spark):
            writer.saveAsTable(self.name(namespace, version))
        before = self._version(namespace, table)
        self._show(namespace, table, f"SELECT * FROM {self.name(namespace, version)}")
        self._forget(namespace, table, before)
        return self.read(namespace, table).select(*columns)

    def _show(self, namespace: str, view: str, query: str) -> None:
        """Make a name show a query; one change of the catalog, also for a name in use."""
        name = self.name(namespace, view)
        if self.exists(namespace, view):
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            self.spark.sql(f"CREATE VIEW {name} AS {query}")

    def _version(self, namespace: str, table: str) -> str:
        """The table that holds a stored table's rows: its newest version, or itself."""
        if self.exists(namespace, table):
            about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(namespace, table)}")
            for row in about.filter("col_name = 'View Text'").collect():
                if version := _VERSION.search(row["data_type"]):
                    return version[1]
        return table

    def _forget(self, namespace: str, table: str, before: str) -> None:
        """Take versions older than the one before out of the catalog; their files stay.

        The one before stays for readers that have just looked up its name.
        """
        known = self.spark.sql(
            f"SHOW TABLES IN {_quote(self.database(namespace))} LIKE '{table}__*'").collect()
        for row in known:
            if re.fullmatch(re.escape(table) + "__[0-9a-f]{16}", row["tableName"]) and row["tableName"] < before:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(namespace, row['tableName'])}")

    def append(self, df: DataFrame, namespace: str, table: str) -> None:
        """Append rows, creating the table from the rows' schema when absent."""
        if self.exists(namespace, table):
            df.select(*self.read(namespace, table).columns).write.insertInto(
                self.name(namespace, self._version(namespace, table)))
        else:
            self.replace(df, namespace, table)

    def replace_partitions(self, df: DataFrame, namespace: str, table: str, *,
                           partition_by: list[str], gather: bool = True) -> None:
        """Overwrite only the partitions present in ``df``; create the table if absent.

        ``gather`` brings the rows of a partition together first, for few files
        each.  Without it, tasks write the rows they hold, which suits a frame
        of one partition, or one that is dealt by partition already.
        """
        if not self.exists(namespace, table):
            self.replace(df, namespace, table, partition_by=partition_by, gather=gather)
            return
        name = self.name(namespace, self._version(namespace, table))
        columns = self.spark.table(name).columns
        # The frame's own session does the writing: a stream has one of its own.
        session = df.sparkSession
        with (setting(session, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
              spread_partitioned_writes(session)):
            if gather:
                df = shuffled(df, *partition_by, rebalance=True)
            df.select(*columns).write.insertInto(name, overwrite=True)

    def drop_partitions(self, namespace: str, table: str, column: str, values) -> None:
        """Remove whole partitions, for keys that no longer hold any row."""
        values = list(values)
        if not values or not self.exists(namespace, table):
            return
        specs = ", ".join(
            f"PARTITION ({_quote(column)} = {'NULL' if v is None else repr(str(v))})"
            for v in values)
        name = self.name(namespace, self._version(namespace, table))
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")

    def publish_view(self, query: str, namespace: str, view: str) -> DataFrame:
        """Publish a query over stored tables as a lasting view of the namespace.

        Every session reads it by name, and it follows its tables when they are
        replaced.  Publishing again replaces the view.
        """
        self._show(namespace, view, query)
        return self.spark.table(self.name(namespace, view))

    def row_count(self, namespace: str, table: str) -> int:
        return self.read(namespace, table).count()


def materialize(warehouse: Warehouse, result: DataFrame | str, name: str, kind: str = "table",
                namespace: str = MARTS_MARKETING) -> DataFrame:
    """Publish a result for SQL and dashboard clients and return it read back by name.

    ``kind="table"`` replaces the table in full with a DataFrame; ``kind="view"``
    publishes a SQL query over stored tables, which always shows the current result.
    The catalog keeps views as SQL, so a DataFrame can only be published as a table.
    """
    if kind not in ("table", "view"):
        raise ValueError(f"unknown kind {kind!r}; expected 'table' or 'view'")
    if isinstance(result, str) != (kind == "view"):
        raise TypeError("a view is published from a SQL query, a table from a DataFrame")
    if kind == "view":
        return warehouse.publish_view(result, namespace, name)
    return warehouse.replace(result, namespace, name)

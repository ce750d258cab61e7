"""Publishing reports together, as releases.

Dashboards read several marts side by side, so all of them must change at one
moment.  Every release writes its rows of each mart as a partition of its own.
Each mart's name is a view that shows the partition of the current release, and
which release is current stands in one small view.  Changing that view is a single
catalog step that switches all marts at once.  A release that stops while it is
written is never shown; the next run starts a new one.

Earlier releases stay readable for a while, so a bad one can be withdrawn.  Those
no longer kept leave the catalog, and their files are left to your expiry rules.
A mart keeps its columns from release to release.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import LOADED_AT
from adpulse.sources.catalog import MARTS_MARKETING, MARTS_PRODUCT, WAREHOUSE, Warehouse

MARTS = {
    "campaign_insights": MARTS_MARKETING, "campaign_summary": MARTS_MARKETING,
    "channel_metrics": MARTS_MARKETING, "platform_metrics": MARTS_MARKETING,
    "conversion_funnel": MARTS_MARKETING, "time_series": MARTS_MARKETING,
    "product_sales": MARTS_PRODUCT, "category_performance": MARTS_PRODUCT,
}
RELEASES = "mart_releases"
RELEASE = "_release"
KEPT = 5


def _rows_of(mart: str) -> str:
    """The table that holds a mart's rows of all releases."""
    return f"{mart}_releases"


def releases(warehouse: Warehouse) -> list[str]:
    """Complete releases that can be shown, the current one first."""
    if not warehouse.exists(WAREHOUSE, RELEASES):
        return []
    return list(warehouse.spark.table(warehouse.name(WAREHOUSE, RELEASES)).first()["releases"])


def _switch(warehouse: Warehouse, to: list[str]) -> None:
    """Show the first of the given releases in all marts; one change of the catalog."""
    names = ", ".join(f"'{release}'" for release in to)
    warehouse.publish_view(f"SELECT array({names}) AS releases", WAREHOUSE, RELEASES)


def publish_release(warehouse: Warehouse, marts: dict[str, DataFrame], kept: int = KEPT) -> str:
    """Write all marts, then show them together; return the name of the release.

    ``kept`` counts the releases that stay readable, this one included.
    """
    release = f"{time.time_ns():016x}"
    for mart, rows in marts.items():
        # All rows go to one partition, so tasks write them where they are and in their order.
        warehouse.replace_partitions(rows.withColumn(RELEASE, F.lit(release)), MARTS[mart], _rows_of(mart),
                                     partition_by=[RELEASE], gather=False)
    shown = [release, *releases(warehouse)][:kept]
    _switch(warehouse, shown)
    # These views only change when a mart is new.
    current = f"(SELECT releases[0] FROM {warehouse.name(WAREHOUSE, RELEASES)})"
    for mart, rows in marts.items():
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        warehouse.publish_view(
            f"SELECT {columns} FROM {warehouse.name(MARTS[mart], _rows_of(mart))} WHERE {RELEASE} = {current}",
            MARTS[mart], mart)
    for mart in marts:
        _forget(warehouse, mart, shown)
    return release


def _forget(warehouse: Warehouse, mart: str, shown: list[str]) -> None:
    """Take releases that are not kept, or were never finished, out of the catalog."""
    stored = warehouse.read(MARTS[mart], _rows_of(mart)).select(RELEASE).distinct().collect()
    warehouse.drop_partitions(MARTS[mart], _rows_of(mart), RELEASE,
                              [row[RELEASE] for row in stored if row[RELEASE] not in shown])


def withdraw_release(warehouse: Warehouse) -> str:
    """Show the release before the current one again, in all marts at once; return its name."""
    shown = releases(warehouse)
    if len(shown) < 2:
        raise ValueError("there is no earlier release to return to")
    _switch(warehouse, shown[1:])
    return shown[1]


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Rows and newest load of every mart, as the warehouse's session reads it by name."""
    out = None
    for mart, namespace in MARTS.items():
        rows = warehouse.read(namespace, mart)
        newest = F.max(LOADED_AT) if LOADED_AT in rows.columns else F.lit(None).cast("timestamp_ntz")
        part = rows.agg(F.count(F.lit(1)).alias("row_count"), newest.alias("latest_load")).select(
            F.lit(mart).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out

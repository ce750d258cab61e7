"""The warehouse build: staging, the campaign-day fact, views and marts.

``build_models`` rebuilds everything from the raw tables.  ``refresh_warehouse``
is the scheduled job: it loads new landed batches, merges only the new raw
rows into staging, recomputes only the fact dates those rows touch, then
rebuilds the marts from the stored fact.  Every stored step reads the
previous step's stored table, so each step starts from a short lineage and a
lost executor only recomputes the current step.  Steps run in order and the
first failure stops the run; what was already published stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adpulse.functions.metrics import wall_clock
from adpulse.operators import campaign, products, timeseries
from adpulse.operators.staging import max_loaded_at
from adpulse.plans import staged_store as store
from adpulse.plans.releases import MARTS, publish_release
from adpulse.plans.staged_store import staged_name
from adpulse.plans.views import FACT, PLATFORM_DAILY, PRODUCT_DAILY, VIEWS, publish_views
from adpulse.schemas import DATASETS, LOADED_AT, raw_schema
from adpulse.sources.catalog import (
    INTERMEDIATE,
    STAGING,
    WAREHOUSE,
    Warehouse,
)
from adpulse.sources.loader import (
    MERGED,
    create_raw_tables,
    load_raw,
    loaded_file_count,
    read_raw,
    record_step,
    unmerged_loads,
)

CAMPAIGN_PLATFORM = "campaign_platform"
PUBLISHED = "_published_files"

RESULT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("row_count", LongType(), False)])


def staged(warehouse: Warehouse, dataset: str) -> DataFrame:
    return store.read_staged(warehouse, dataset)


# ---------------------------------------------------------------- staging

def build_staging(warehouse: Warehouse, datasets=DATASETS) -> None:
    """Store the current version of every key of the datasets, in full."""
    for dataset in datasets:
        loads = unmerged_loads(warehouse, dataset)
        store.store_latest(warehouse, read_raw(warehouse, dataset), dataset)
        record_step(warehouse, dataset, loads, MERGED)


def merge_staged(warehouse: Warehouse, raw: DataFrame, dataset: str) -> DataFrame:
    """Merge raw rows loaded after the staged table's newest load into it.

    The increment is found with a literal filter on ``_loaded_at``, which
    reaches the Parquet scan of the raw log.  An absent or empty staged table
    takes every raw row.
    """
    stored = (staged(warehouse, dataset)
              if warehouse.exists(STAGING, store.staged_name(dataset)) else None)
    watermark = max_loaded_at(stored)
    if watermark is None:
        store.merge_latest(warehouse, raw, dataset)
        return staged(warehouse, dataset)
    increment = raw.filter(F.col(LOADED_AT) > wall_clock(watermark))
    # Row-group statistics answer this for most of the log; an hour without
    # new versions then rewrites nothing.
    if not increment.isEmpty():
        store.merge_latest(warehouse, increment, dataset)
    return staged(warehouse, dataset)


def merge_staging(warehouse: Warehouse, datasets=DATASETS) -> None:
    """Merge the loads not merged yet into the staged tables, however old their rows are.

    A load counts as merged once its staged table is complete.  Merging it again
    after a stop changes nothing, since the newest version of a key always wins.
    """
    for dataset in datasets:
        loads = unmerged_loads(warehouse, dataset)
        if not warehouse.exists(STAGING, staged_name(dataset)):
            store.merge_latest(warehouse, read_raw(warehouse, dataset), dataset)
        elif loads:
            store.merge_latest(warehouse, read_raw(warehouse, dataset, loads), dataset,
                               keep_newer_stored=True)
        record_step(warehouse, dataset, loads, MERGED)


# ---------------------------------------------------------------- the fact

def _fact_from(events: DataFrame, conversions: DataFrame) -> DataFrame:
    return campaign.campaign_daily_performance(events, conversions).select(*campaign.FACT_COLUMNS)


#: Tables with one partition for each day, made from staged events and conversions.  Every
#: mart is built from them, so a run reads the staged rows of changed days only.
DAILY = {
    FACT: lambda events, conversions: _fact_from(events, conversions),
    PLATFORM_DAILY: lambda events, conversions: campaign.daily_platform_counts(events),
    PRODUCT_DAILY: lambda events, conversions: products.daily_product_sales(conversions),
}


def build_fact(warehouse: Warehouse) -> DataFrame:
    """Store the campaign-day fact, and the daily platform counts and product sales."""
    for table, made_from in DAILY.items():
        warehouse.replace(made_from(staged(warehouse, "ad_events"), staged(warehouse, "conversions")),
                          WAREHOUSE, table, partition_by=["date"])
    store.clear_pending(warehouse)
    return warehouse.read(WAREHOUSE, FACT)


def refresh_fact(warehouse: Warehouse, mode: str = "changed_dates") -> DataFrame:
    """Bring the stored fact up to date with the staged tables.

    ``changed_dates`` recomputes every date that staging merges recorded as
    touched since the last refresh (old dates of moved rows included) and
    removes dates left without rows, so the fact always equals a full
    rebuild.  ``new_dates`` only appends dates after the fact's greatest date;
    earlier dates keep their old figures.
    """
    if not all(warehouse.exists(WAREHOUSE, table) for table in DAILY):
        return build_fact(warehouse)
    if mode not in ("new_dates", "changed_dates"):
        raise ValueError(f"unknown refresh mode {mode!r}")
    dates = store.pending_dates(warehouse)
    if mode == "new_dates":
        # The dates it leaves stale stay listed for the next full refresh.
        _replace_dates(warehouse, [table for table in DAILY if table != FACT], dates)
        return _append_new_dates(warehouse)
    _replace_dates(warehouse, list(DAILY), dates)
    store.clear_pending(warehouse)
    return warehouse.read(WAREHOUSE, FACT)


def _staged_on(warehouse: Warehouse, dataset: str, dates: list) -> DataFrame:
    """Staged rows of the given event dates, read by partition pruning."""
    return (warehouse.read(STAGING, store.staged_name(dataset))
            .filter(store.date_filter(store.PART, dates))
            .select(*raw_schema(dataset).fieldNames()))


def _replace_dates(warehouse: Warehouse, tables: list[str], dates: list) -> None:
    """Recompute the given dates of the daily tables from staging and swap them in."""
    if not dates:
        return
    for table in tables:
        fresh = DAILY[table](*(_staged_on(warehouse, dataset, dates) for dataset in ("ad_events", "conversions")))
        warehouse.replace_partitions(fresh, WAREHOUSE, table, partition_by=["date"])
        # Reads few columns, and returns one value per calendar day at most.
        present = {r["date"] for r in fresh.select("date").distinct().collect()}
        warehouse.drop_partitions(WAREHOUSE, table, "date", [d for d in dates if d not in present])


def _append_new_dates(warehouse: Warehouse) -> DataFrame:
    stored = warehouse.read(WAREHOUSE, FACT)
    newest = stored.agg(F.max("date")).first()[0]
    events, conversions = (warehouse.read(STAGING, staged_name(d)) for d in ("ad_events", "conversions"))
    if newest is not None:
        later = F.col(store.PART) > F.lit(newest)
        events, conversions = events.filter(later), conversions.filter(later)
    fresh = _fact_from(events.drop(store.PART), conversions.drop(store.PART))
    warehouse.append(fresh.select(*stored.columns), WAREHOUSE, FACT)
    return warehouse.read(WAREHOUSE, FACT)


# ---------------------------------------------------------------- results

def publish_results(warehouse: Warehouse) -> None:
    """Publish the four intermediate views, and the eight marts as one release."""
    campaigns = staged(warehouse, "campaigns")
    items = staged(warehouse, "products")
    sales = warehouse.read(WAREHOUSE, PRODUCT_DAILY)
    perf = warehouse.read(WAREHOUSE, FACT)
    with_platform = warehouse.replace(
        campaign.campaign_platform_from_counts(campaigns, warehouse.read(WAREHOUSE, PLATFORM_DAILY)),
        WAREHOUSE, CAMPAIGN_PLATFORM)

    publish_views(warehouse)

    publish_release(warehouse, {
        "campaign_insights": campaign.campaign_insights(perf, campaigns),
        "campaign_summary": campaign.campaign_summary(with_platform, perf),
        "channel_metrics": campaign.channel_metrics(campaigns, perf),
        "platform_metrics": campaign.platform_metrics(with_platform, perf),
        "conversion_funnel": campaign.conversion_funnel(perf, with_platform),
        "time_series": timeseries.time_series(perf),
        "product_sales": products.product_sales(items, sales, with_platform),
        "category_performance": products.category_performance(items, sales, campaigns),
    })


def result_counts(warehouse: Warehouse) -> DataFrame:
    """One row per published result with its row count."""
    spark = warehouse.spark
    rows = [(staged_name(d), warehouse.row_count(STAGING, staged_name(d))) for d in DATASETS]
    rows.append((FACT, warehouse.row_count(WAREHOUSE, FACT)))
    rows += [(v, warehouse.row_count(INTERMEDIATE, v)) for v in VIEWS]
    rows += [(m, warehouse.row_count(namespace, m)) for m, namespace in MARTS.items()]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def build_models(warehouse: Warehouse) -> DataFrame:
    """Build all 18 results from the raw tables as they stand."""
    create_raw_tables(warehouse)
    build_staging(warehouse)
    build_fact(warehouse)
    publish_results(warehouse)
    return result_counts(warehouse)


def refresh_warehouse(spark: SparkSession, landing: str, warehouse: Warehouse, *,
                      mode: str = "changed_dates") -> DataFrame:
    """The scheduled job: load new batches, merge staging, refresh the fact, rebuild marts.

    The number of files behind the published results is kept last of all.  A
    run that finds no other files, and no date left to refresh, has nothing to
    do; a run that stopped anywhere before is taken up again.
    """
    load_raw(spark, landing, warehouse, only_new=True)
    files = loaded_file_count(warehouse)
    if _published_files(warehouse) != files or store.pending_dates(warehouse):
        merge_staging(warehouse)
        refresh_fact(warehouse, mode=mode)
        publish_results(warehouse)
        warehouse.replace(spark.range(1).select(F.lit(files).cast("bigint").alias("files")),
                          WAREHOUSE, PUBLISHED)
    return result_counts(warehouse)


def _published_files(warehouse: Warehouse) -> int | None:
    """Number of landed files that the published results were made from."""
    stored = warehouse.read_if_exists(WAREHOUSE, PUBLISHED)
    row = stored.first() if stored is not None else None
    return row["files"] if row else None

"""Fixed schemas of the five marketing and e-commerce datasets.

Every dataset is a log of row versions: the business columns below plus
``_loaded_at``, the load time of the file a row arrived in.  The first column
of each dataset is its primary key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOADED_AT = "_loaded_at"


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


# Business columns of each dataset, key first, in file order.
BUSINESS_SCHEMAS: dict[str, StructType] = {
    "users": StructType(_fields(
        ("user_id", StringType()),
        ("name", StringType()),
        ("email", StringType()),
        ("segment", StringType()),
        ("signup_date", DateType()),
    )),
    "products": StructType(_fields(
        ("product_id", StringType()),
        ("name", StringType()),
        ("category", StringType()),
        ("price", DoubleType()),
    )),
    "campaigns": StructType(_fields(
        ("campaign_id", StringType()),
        ("name", StringType()),
        ("channel", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
    )),
    "ad_events": StructType(_fields(
        ("event_id", StringType()),
        ("user_id", StringType()),
        ("campaign_id", StringType()),
        ("event_type", StringType()),
        ("timestamp", TimestampNTZType()),
        ("platform", StringType()),
    )),
    "conversions": StructType(_fields(
        ("conversion_id", StringType()),
        ("user_id", StringType()),
        ("product_id", StringType()),
        ("campaign_id", StringType()),
        ("timestamp", TimestampNTZType()),
        ("revenue", DoubleType()),
    )),
}

DATASETS: tuple[str, ...] = tuple(BUSINESS_SCHEMAS)

KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in BUSINESS_SCHEMAS.items()}


def raw_schema(dataset: str) -> StructType:
    """Schema of a raw or staged table: business columns plus ``_loaded_at``."""
    base = BUSINESS_SCHEMAS[dataset]
    return StructType(base.fields + [StructField(LOADED_AT, TimestampNTZType(), True)])


def business_schema(dataset: str) -> StructType:
    """Schema of a landed batch file, which carries no load stamp (a fresh copy)."""
    return StructType(list(BUSINESS_SCHEMAS[dataset].fields))


def key_of(dataset: str) -> str:
    return KEYS[dataset]


LOAD_MARKER_SCHEMA = StructType(_fields(
    ("marker_key", StringType()),
    ("last_timestamp", StringType()),
))

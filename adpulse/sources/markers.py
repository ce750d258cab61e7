"""Progress markers: the last processed time, saved as text per run.

A marker is stored under ``metadata/YYYYmmdd_HHMMSS.json`` with its time as
ISO-8601 text.  Parsing is strict and never raises: text that is not a valid
time gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import wall_clock
from adpulse.sources.datasets import batch_time_of

ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
MARKER_NAME = r"^metadata/(\d{8}_\d{6})\.json$"


def parse_iso_local(c) -> F.Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as a wall-clock timestamp, NULL if invalid."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_LOCAL), c.try_cast("timestamp_ntz"))


def read_load_marker(markers: DataFrame) -> DataFrame:
    """Each marker with its saved time and the run time named by its key."""
    return markers.select(
        "marker_key",
        parse_iso_local("last_timestamp").alias("marker_ts"),
        batch_time_of(F.regexp_extract("marker_key", MARKER_NAME, 1)).alias("batch_time"),
    )


def latest_marker(markers: DataFrame, up_to_key: str | None = None):
    """Time of the newest marker, optionally among keys at most ``up_to_key``.

    Markers are one small row per run; the newest one is found with a single
    aggregate and only that value reaches the driver.  None when no marker
    qualifies.
    """
    chosen = markers
    if up_to_key is not None:
        chosen = chosen.filter(F.col("marker_key") <= F.lit(up_to_key))
    row = chosen.agg(F.max_by(parse_iso_local("last_timestamp"), F.col("marker_key"))).first()
    return row[0] if row else None


def after_watermark(df: DataFrame, ts_col: str, marker) -> DataFrame:
    """Rows strictly later than the marker; all rows when there is no marker."""
    if marker is None:
        return df
    return df.filter(F.col(ts_col) > wall_clock(marker))

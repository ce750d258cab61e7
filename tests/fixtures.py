"""A hand-sized history of loads with known results.

All names, ids and amounts are made up for the tests.  Two load times: L1
and L2 one hour later.  It holds a corrected event, a late conversion, a
conversion on a day without ad events, unknown campaigns, an event type
other than impression or click, a platform tie and an idle campaign.
"""

import datetime as dt
import os

from adpulse.schemas import raw_schema

L1 = dt.datetime(2024, 6, 1, 0, 0)
L2 = dt.datetime(2024, 6, 1, 1, 0)


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)


ROWS = {
    "users": [
        ("u1", "Ann", "ann@example.com", "A", d("2021-01-01"), L1),
        ("u1", "Ann", "ann@example.com", "B", d("2021-01-01"), L2),
        ("u2", "Bob", None, None, None, L1),
        ("u2", "Bob", None, None, None, L1),
    ],
    "products": [
        ("p1", "Runner", "Running", 100.0, L1),
        ("p2", "Racer", "Running", 120.0, L1),
        ("p3", "Lifter", "Training", 80.0, L1),
    ],
    "campaigns": [
        ("c1", "Spring", "Email", d("2024-01-01"), d("2024-03-01"), L1),
        ("c2", "Summer", "Search", d("2024-01-01"), None, L1),
        ("c3", "Idle", "Social", d("2024-01-01"), d("2024-02-01"), L1),
    ],
    "ad_events": [
        ("e1", "u1", "c1", "impression", ts("2024-01-28 10:00:00"), "iOS", L1),
        ("e2", "u1", "c1", "impression", ts("2024-01-28 11:00:00"), "iOS", L1),
        ("e3", "u1", "c1", "impression", ts("2024-01-28 12:00:00"), "Web", L1),
        ("e3", "u1", "c1", "click", ts("2024-01-28 12:00:00"), "Web", L2),
        ("e4", "u1", "c1", "click", ts("2024-01-29 09:00:00"), "iOS", L1),
        ("e5", "u2", "c2", "impression", ts("2024-02-01 23:59:59.999"), "Web", L1),
        ("e6", "u2", "c2", "share", ts("2024-02-01 08:00:00"), "Android", L1),
        ("e7", "u2", "c9", "click", ts("2024-02-01 09:00:00"), "Web", L1),
    ],
    "conversions": [
        ("v1", "u1", "p1", "c1", ts("2024-01-28 13:00:00"), 100.0, L1),
        ("v2", "u1", "p1", "c1", ts("2024-01-29 10:00:00"), 50.0, L2),
        ("v3", "u2", "p2", "c2", ts("2024-02-02 00:00:00"), 80.0, L1),
        ("v4", "u2", "p2", "c9", ts("2024-02-01 10:00:00"), 20.0, L1),
    ],
}


def write(spark, folder, rows=ROWS):
    """Write the tables as ``<dataset>.parquet`` folders; return the folder."""
    for name, data in rows.items():
        spark.createDataFrame(data, raw_schema(name)).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder

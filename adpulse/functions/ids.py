"""Ids on their way between tasks.

Most ids are UUIDs, written as 36 characters that compress badly.  A shuffle of
mostly ids moves about half as much when each of them travels as 16 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_BYTES = 16
#: Follows any other text, which so is never as short as a packed UUID.
_END = bytes(_BYTES + 1)


def _packed(name: str) -> F.Column:
    text = F.col(name)
    return F.when(text.rlike(UUID), F.unhex(F.translate(text, "-", ""))).otherwise(
        F.concat(text.cast("binary"), F.lit(_END)))


def _unpacked(name: str) -> F.Column:
    digits = F.lower(F.hex(name))
    uuid = F.concat_ws("-", *[F.substring(digits, start, n) for start, n in
                              ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    text = F.expr(f"substring(`{name}`, 1, length(`{name}`) - {_BYTES + 1})").cast("string")
    return F.when(F.length(name) == _BYTES, uuid).otherwise(text)


def shuffled(df: DataFrame, *by: str, rebalance: bool = False) -> DataFrame:
    """``df`` repartitioned by columns, or rebalanced, with other ids packed on their way.

    Ids are the text columns whose name ends in ``_id``; any text comes back as it was.
    """
    ids = [name for name, kind in df.dtypes if kind == "string" and name.endswith("_id") and name not in by]
    packed = df.withColumns({name: _packed(name) for name in ids})
    moved = packed.hint("rebalance", *by) if rebalance else packed.repartition(*by)
    return moved.withColumns({name: _unpacked(name) for name in ids})

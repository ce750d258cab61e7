"""Column expressions on texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: the blank and the controls from tab to carriage return.
SPACE = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """The runs of other characters than ASCII white space; none for NULL."""
    # Java's \\s is exactly that set, and quicker than a class or a repetition.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")


def text_key(doc_id: Column, text: Column) -> Column:
    """Names a document by id and text, NULLs included; rows that repeat share it."""
    return F.struct(F.coalesce(doc_id, F.lit(-2**63)).alias("id"),
                    F.xxhash64(doc_id, text).alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``_rest``.

    However the input names its columns, none can clash with those that an
    operator adds; :func:`unpacked` gives them back.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("_rest"))


def unpacked(rows: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The packed columns as they were, or with another text and ``n_chars`` counted anew."""
    def value(i: int, name: str) -> Column:
        if name == "text":
            return F.col("text") if text is None else text
        if name == "n_chars" and text is not None:
            return F.length(text).cast("long")
        return F.col("doc_id") if name == "doc_id" else F.col(f"_rest.c{i}")

    return rows.select(*[value(i, name).alias(name) for i, name in enumerate(columns)])

"""Which products the same customers buy.

Counting the customers that two products share means looking at every pair of
products that a customer bought.  Most customers have few, and their pairs are
counted as rows.  The pairs of a customer with very many products would outgrow
the data, so those customers are counted as bits: two products share the
customers whose bits are set in both.  This is done for blocks of products, and
only the best partners of each product leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.functions.metrics import ratio
from adpulse.session import written

BEST = 10
#: Customers with more different products than this are counted as bits.
FEW_PRODUCTS = 64
#: Products on either side of a block.
BLOCK = 512


def _pairs(bought: DataFrame) -> DataFrame:
    """Customers in common of every two products, among customers with few products."""
    baskets = bought.where(F.col("products") <= FEW_PRODUCTS).groupBy("user_id").agg(
        F.collect_list("product_id").alias("basket"))
    return (baskets.select(F.explode("basket").alias("product_id"), "basket")
            .select("product_id", F.explode("basket").alias("other_product_id"))
            .where("product_id <> other_product_id")
            .groupBy("product_id", "other_product_id").agg(F.count("*").alias("common_customers")))


def _best_of_block(most: int):
    """Adds up one block's counts; returns each product's best partners in it."""
    def count(block: pa.Table) -> pa.Table:
        def numbered(name: str) -> tuple[np.ndarray, np.ndarray]:
            """The products of one side in order, and each row's number (-1 for none)."""
            column = block.column(name).combine_chunks().dictionary_encode()
            products = column.dictionary.to_numpy(zero_copy_only=False)
            order = np.argsort(products)
            place = np.empty(len(order) + 1, np.int64)
            place[order], place[-1] = np.arange(len(order)), -1
            return products[order], place[column.indices.fill_null(len(order)).to_numpy(zero_copy_only=False)]

        (products, rows), (others, columns) = numbered("product_id"), numbered("other_product_id")
        common = np.zeros((len(products), len(others)), np.int64)
        pairs = (rows >= 0) & (columns >= 0)
        common[rows[pairs], columns[pairs]] = block.column("common_customers").to_numpy()[pairs]
        group = block.column("group").fill_null(-1).to_numpy()
        bits = np.unpackbits(block.column("bits").fill_null(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1)
        groups = np.unique(group[~pairs])
        for start in range(0, len(groups), 64):
            some = groups[start:start + 64]
            inside = ~pairs & (group >= some[0]) & (group <= some[-1])
            sides = []
            for numbers, size in ((rows, len(products)), (columns, len(others))):
                own = np.flatnonzero(inside & (numbers >= 0))
                held = np.zeros((size, len(some), 64), np.float32)
                held[numbers[own], np.searchsorted(some, group[own])] = bits[own]
                sides.append(held.reshape(size, -1))
            common += (sides[0] @ sides[1].T).astype(np.int64)
        common[products[:, None] == others[None, :]] = 0
        # Partners are in order, so a stable sort ranks equal counts by product.
        best = np.argsort(-common, axis=1, kind="stable")[:, :most]
        counts = np.take_along_axis(common, best, 1)
        row, place = np.nonzero(counts)
        return pa.table({"product_id": pa.array(products[row], pa.string()),
                         "other_product_id": pa.array(others[best[row, place]], pa.string()),
                         "common_customers": pa.array(counts[row, place], pa.int64())})
    return count


def bought_together(products: DataFrame, conversions: DataFrame, most: int = BEST) -> DataFrame:
    """For each product, the ``most`` others that share the most customers with it.

    A customer counts once for a product, whenever and however often they bought
    it.  Purchases without a customer or of unknown products are left out.
    """
    sold = conversions.where("user_id is not null").select("user_id", "product_id").distinct()
    bought = written(sold.join(products.select("product_id"), "product_id", "left_semi").withColumn(
        "products", F.count("*").over(Window.partitionBy("user_id"))), "bought")
    pairs = written(_pairs(bought), "bought-together")

    many = bought.where(F.col("products") > FEW_PRODUCTS)
    buyers = written(many.select("user_id").distinct().withColumn("_n", F.monotonically_increasing_id()), "buyers")
    held = written(many.join(buyers, "user_id").groupBy("product_id", F.shiftright("_n", 6).alias("group")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_n % 64 as int))")).alias("bits")), "buyers")
    of_many = written(held.select("product_id").distinct(), "buyers")
    blocks = math.ceil(of_many.count() / BLOCK) or 1

    # Only pairs of products that such a customer bought can gain from the bits.
    shared = (pairs.join(of_many, "product_id", "left_semi")
              .join(of_many.withColumnRenamed("product_id", "other_product_id"), "other_product_id", "left_semi"))
    counted = pairs.join(of_many.withColumn("_one", F.lit(True)), "product_id", "left").join(
        of_many.select(F.col("product_id").alias("other_product_id"), F.lit(True).alias("_other")),
        "other_product_id", "left").where("_one is null or _other is null")

    def block(name: str) -> F.Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks))

    nobody = F.lit(None).cast("string")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["row", "column", "product_id", "other_product_id", "common_customers", "group", "bits"]
    no_bits = [F.lit(None).cast("long").alias(name) for name in ("group", "bits")]
    cells = shared.select(block("product_id").alias("row"), block("other_product_id").alias("column"),
                          "product_id", "other_product_id", "common_customers", *no_bits).union(
        held.select(block("product_id").alias("row"), every.alias("column"), "product_id", nobody,
                    F.lit(0).cast("long"), "group", "bits")).union(
        held.select(every.alias("row"), block("product_id").alias("column"), nobody, "product_id",
                    F.lit(0).cast("long"), "group", "bits")).toDF(*columns)
    in_blocks = cells.groupBy("row", "column").applyInArrow(
        _best_of_block(most), "product_id string, other_product_id string, common_customers long")

    by_count = Window.partitionBy("product_id").orderBy(F.desc("common_customers"), "other_product_id")
    best = (counted.select(*in_blocks.columns).union(in_blocks)
            .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= most))
    customers = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    return best.join(customers, "product_id").select(
        "product_id", "rank", "other_product_id", "common_customers",
        ratio("common_customers", "customers").alias("share"))

"""Mine exact frequent itemsets up to a maximum size.

Spark's FP-growth has no itemset size limit, so a few large, similar baskets cause a combinatorial
explosion. This module uses Apriori: itemsets grow one item at a time, and a basket only generates
a candidate if it contains two frequent itemsets that differ in their last item. Two cases would
still generate too many candidates, so they are handled separately while keeping counts exact:

* Identical baskets are deduplicated and weighted by their number of copies.
* The largest baskets are excluded from candidate generation. Fewer than the minimum count are
  excluded, so another basket still generates every frequent itemset. A bitmask per item adds the
  excluded baskets back into the counts.

Candidate generation for any remaining large basket is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from snapstrata.operators.joins import lookup_join, tiled_self_join
from snapstrata.operators.stacking import union_all
from snapstrata.session import materialize

_MASK_BITS = 63


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` items that occur in at least ``min_count`` baskets.

    ``basket_items`` has a ``basket`` and an ``item`` column. The result has the sorted ``items``, their
    ``basket_count`` and their ``support``, the fraction of all baskets that contain them.
    """
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "contents"
    )
    baskets = materialize(_summarize_baskets(basket_items), "baskets")
    mask = _bit_per_basket(
        [
            row.basket
            for row in baskets.orderBy(desc("size")).take(
                min(min_count - 1, _MASK_BITS)
            )
        ]
    )

    item_counts = basket_items.groupBy("item").agg(
        count("*").alias("basket_count"), bit_or(mask).alias("in_largest")
    )
    weighted_baskets = (
        baskets.filter((mask == 0) & (col("size") > 1))
        .groupBy("size", "digest_high", "digest_low")
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )
    candidates = lookup_join(basket_items, weighted_baskets, "basket", "inner")
    candidates = lookup_join(
        candidates,
        item_counts.filter(col("basket_count") >= min_count),
        "item",
        "inner",
    )
    candidates = candidates.selectExpr(
        "basket", "copies", "item AS item_1", "in_largest"
    )

    itemset_dfs = []
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        candidates = _extend_itemsets(materialize(candidates, "occurrences"), item_cols)
        counts = candidates.groupBy(*item_cols).agg(
            expr("sum(copies) + bit_count(max(in_largest)) AS basket_count")
        )
        frequent = materialize(
            counts.filter(col("basket_count") >= min_count), "itemsets"
        )
        itemset_dfs.append(
            frequent.select(array(*item_cols).alias("items"), "basket_count")
        )
        candidates = lookup_join(candidates, frequent, item_cols, "left_semi")
    return union_all(itemset_dfs).withColumn(
        "support", col("basket_count") / baskets.count()
    )


def _summarize_baskets(basket_items: DataFrame) -> DataFrame:
    """Compute each basket's ``size`` and an order-independent 128-bit digest of its items."""
    return basket_items.groupBy("basket").agg(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), "item")).alias("digest_high"),
        bit_xor(xxhash64(lit(2), "item")).alias("digest_low"),
    )


def _bit_per_basket(basket_ids: Sequence[object]) -> Column:
    """Map each of ``basket_ids`` to a unique single-bit mask, and all other baskets to 0."""
    mask = lit(0).cast("bigint")
    for position, basket_id in enumerate(basket_ids):
        mask = when(col("basket") == basket_id, 1 << position).otherwise(mask)
    return mask


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidates with ``item_cols`` by joining a basket's itemsets that differ only in their last item."""
    *prefix, last_col, new_col = item_cols
    return tiled_self_join(occurrences, ["basket", *prefix], last_col).selectExpr(
        "basket",
        "a.copies",
        *prefix,
        f"a.{last_col}",
        f"b.{last_col} AS {new_col}",
        "a.in_largest & b.in_largest AS in_largest",
    )

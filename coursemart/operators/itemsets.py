"""Exact frequent itemset mining.

The input has one row per `basket` and `item`. Baskets are never joined to each other, so the cost
of an item is linear in its row count, even if it appears in a third of all baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from coursemart.operators.joins import join_totals, stack
from coursemart.operators.running import top_n_per_key
from coursemart.sources.scratch import materialize

# Baskets with more items than this are too wide to self-join without salting.
WIDE_BASKET = 64


def pair_occurrences(items: DataFrame, min_support: int) -> DataFrame:
    """Return (`basket`, `item`, `other`) co-occurrences with item < other.

    The result is complete for every pair that appears in at least `min_support` baskets.

    Each item's `min_support - 1` largest wide baskets are deferred from pair generation. A frequent
    pair is still generated by its smallest basket, which cannot be deferred for either item, and
    its other baskets are then recovered by lookup. The widest baskets are therefore never expanded.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    wide = basket_sizes.filter(col("size") > WIDE_BASKET)
    if wide.isEmpty():
        return _generate_pairs(items, items, ["basket"])

    wide = materialize(wide)
    largest_first = [desc("size"), asc("basket")]
    deferred = materialize(
        top_n_per_key(
            items.join(wide, "basket"), ["item"], largest_first, min_support - 1
        ).select("basket", "item")
    )
    remaining = items.join(deferred, ["basket", "item"], "left_anti").join(
        wide, "basket", "left"
    )
    pairs = materialize(_generate_salted_pairs(remaining))

    candidates = pairs.select("item", "other").distinct()
    rename_map = {"item": "other"}
    by_item = candidates.join(deferred, "item").join(
        items.withColumnsRenamed(rename_map), ["basket", "other"], "left_semi"
    )
    by_other = candidates.join(deferred.withColumnsRenamed(rename_map), "other").join(
        items, ["basket", "item"], "left_semi"
    )
    return pairs.unionByName(by_item.unionByName(by_other).distinct())


def find_frequent_itemsets(
    items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find itemsets of size 2 to `max_size` that appear in at least `min_support` baskets.

    Returns each itemset's `items` in ascending order and its support count in `baskets`.

    Itemsets are extended one item at a time in order of increasing support, by joining frequent
    itemsets in the same basket that differ only in their last item. The cost therefore scales with
    the number of frequent itemsets rather than the number of subsets of a basket.
    """
    support = items.groupBy("item").agg(count("*").alias("support"))
    ranked = join_totals(
        items, support.filter(col("support") >= min_support), "item"
    ).select("basket", struct("support", col("item").alias("id")).alias("item"))
    candidates = pair_occurrences(materialize(ranked), min_support).select(
        "basket", array("item.id").alias("prefix"), col("other").alias("item")
    )
    levels = []
    for size in range(2, max_size + 1):
        counts = candidates.groupBy("prefix", "item").agg(count("*").alias("baskets"))
        frequent = materialize(counts.filter(col("baskets") >= min_support))
        levels.append(frequent)
        if size < max_size:
            pruned = materialize(
                candidates.join(frequent, ["prefix", "item"], "left_semi")
            )
            candidates = _generate_pairs(
                pruned, pruned, ["basket", "prefix"]
            ).selectExpr(
                "basket", "array_append(prefix, item.id) AS prefix", "other AS item"
            )
    return stack(levels).selectExpr(
        "sort_array(array_append(prefix, item.id)) AS items", "baskets"
    )


def _generate_pairs(
    first: DataFrame, second: DataFrame, join_keys: list[str]
) -> DataFrame:
    other_items = second.select(*join_keys, col("item").alias("other"))
    return (
        first.select(*join_keys, "item")
        .join(other_items, join_keys)
        .filter("item < other")
    )


def _generate_salted_pairs(items: DataFrame) -> DataFrame:
    """Generate pairs with a salted self-join, using about `WIDE_BASKET` left items per salt."""
    num_salts = ceil(coalesce("size", lit(1)) / WIDE_BASKET)
    salted = items.withColumn("lane", pmod(xxhash64("item"), num_salts))
    replicated = items.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    return _generate_pairs(salted, replicated, ["basket", "lane"]).drop("lane")

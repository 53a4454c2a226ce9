"""Market basket analysis: association rules between categories that a client buys on the same day."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from tillflow.functions.text import is_non_empty
from tillflow.operators.cooccurrence import pair_counts
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup
from tillflow.plans.purchase_views import filter_valid_date, filter_has_client
from tillflow.sources.tables import Tables

_BASKET_KEYS = ("client_ip", "purchase_date")


def category_association_rules(
    purchases: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Mine ``antecedent`` -> ``consequent`` category rules, with one basket per client and day.

    Returns one rule per member of each itemset of two or three categories whose support is at least
    ``min_support``, with its support count (``baskets``), ``confidence`` and ``lift``.
    """
    valid_purchases = filter_valid_date(filter_has_client(purchases)).filter(
        is_non_empty("product_category")
    )
    items = materialize(
        valid_purchases.select(
            *_BASKET_KEYS, col("product_category").alias("item")
        ).distinct()
    )
    basket_count = items.select(*_BASKET_KEYS).distinct().count()
    min_baskets = math.ceil(Fraction(str(min_support)) * basket_count)

    itemsets = Lookup(_find_frequent_itemsets(items, min_baskets), ["members"])
    rules = (
        itemsets.table.filter(size("members") > 1)
        .select(
            "members",
            explode("members").alias("consequent"),
            col("baskets").alias("together"),
        )
        .withColumn("antecedent", array_remove("members", col("consequent")))
    )
    for side, members in (
        ("antecedent", col("antecedent")),
        ("consequent", array("consequent")),
    ):
        rules = itemsets.join(rules.withColumn("members", members)).withColumnRenamed(
            "baskets", f"with_{side}"
        )
    confidence = col("together") / col("with_antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        col("together").alias("baskets"),
        confidence.alias("confidence"),
        (confidence * basket_count / col("with_consequent")).alias("lift"),
    )


def _find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent itemsets of one to three items, with ascending ``members`` and a ``baskets`` count.

    An itemset can be frequent only if its subsets are (the Apriori property), so baskets keep only frequent
    items. Triples starting with an item are counted as pairs among the items that frequently co-occur with it.
    """
    is_frequent = col("baskets") >= min_baskets
    singletons = Lookup(
        items.groupBy("item").agg(count("*").alias("baskets")).filter(is_frequent),
        ["item"],
    )
    baskets = (
        singletons.join(items, "left_semi")
        .groupBy(*_BASKET_KEYS)
        .agg(collect_list("item").alias("items"))
    )
    baskets = materialize(baskets.select("items").filter(size("items") >= 2))
    pairs = materialize(
        pair_counts(baskets.withColumn("scope", lit(""))).filter(is_frequent)
    )

    extensions = pairs.groupBy(col("first").alias("scope")).agg(
        collect_list("second").alias("partners")
    )
    exploded = baskets.filter(size("items") >= 3).withColumn("scope", explode("items"))
    projected = (
        Lookup(extensions, ["scope"])
        .join(exploded)
        .withColumn("items", array_intersect("partners", "items"))
    )
    triples = pair_counts(projected).filter(is_frequent)
    return (
        singletons.table.select(array("item").alias("members"), "baskets")
        .union(pairs.select(array("first", "second"), "baskets"))
        .union(triples.select(array("scope", "first", "second"), "baskets"))
    )


def run_category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories that clients buy on the same day."""
    return category_association_rules(Tables(spark, data_dir).purchases)

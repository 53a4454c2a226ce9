"""Product recommendations, based on product-to-product transitions and on clusters of similar clients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillflow.functions.aggregates import sum_or_zero
from tillflow.models.imputation import TRAIN_UNTIL
from tillflow.models.tastes import learn_tastes
from tillflow.operators.evaluation import materialize, materialize_with_metrics
from tillflow.operators.joins import Lookup
from tillflow.operators.ranking import top_k, top_k_per_group
from tillflow.operators.sequences import with_position
from tillflow.operators.skew import salt_buckets_per_key
from tillflow.plans.journeys import product_transitions
from tillflow.plans.purchase_views import (
    filter_valid_date,
    filter_has_client,
    filter_has_product,
)
from tillflow.sources.tables import Tables

# Clients with up to this many products are handled with in-row array operations. Does not affect results.
_SHORT_HISTORY_LIMIT = 200


def recommend_next_products(
    purchases: DataFrame, train_until: date, k: int = 10
) -> DataFrame:
    """Return the top ``k`` next products for each product with an outgoing transition before ``train_until``.

    Candidates are ranked by transition count. Each best seller also gets its share of all sales, worth less
    than one transition, which breaks ties and pads the lists of products with few successors.
    """
    training = filter_valid_date(
        filter_has_product(filter_has_client(purchases))
    ).filter(col("purchase_date") < train_until)
    transitions = materialize(product_transitions(purchases, train_until))
    best_sellers = top_k(_popularity(training), [desc("share"), "product_name"], k + 1)
    fallbacks = best_sellers.agg(collect_list(struct("product_name", "share"))).scalar()
    scores = (
        transitions.union(
            transitions.select("source")
            .distinct()
            .withColumn("hints", fallbacks)
            .select("source", inline("hints"))
        )
        .filter(col("source") != col("target"))
        .groupBy(
            col("source").alias("product_name"),
            col("target").alias("suggested_product"),
        )
        .agg(F.sum("weight").alias("score"))
    )
    recommendations = top_k_per_group(
        scores,
        ["product_name"],
        [desc("score"), "suggested_product"],
        k,
        "suggestion_rank",
    )
    return recommendations.select(
        "product_name", "suggestion_rank", "suggested_product"
    )


def recommend_for_clients(
    purchases: DataFrame, k: int = 10, tastes: int = 64, steps: int = 6
) -> DataFrame:
    """Return each client's ``k`` highest-scoring unpurchased products, or all of them if there are fewer.

    Clients are grouped into ``tastes`` clusters over ``steps`` iterations. A product's ``score`` blends its share
    within the client's cluster with its global share, using a mixture weight fitted on held-out purchases.

    The top ``k`` is exact without scoring every client-product pair: for a client with ``n`` products, only
    the top ``n + k`` products of its cluster are candidates.
    """
    client_products = filter_has_product(filter_has_client(purchases)).select(
        "client_ip", "product_name"
    )
    # A product's popularity rank (``place``) also serves as its compact id in the large shuffles.
    popularity_ranks = with_position(
        _popularity(client_products.distinct()),
        [],
        [desc("share"), "product_name"],
        "place",
    )
    catalogue = Lookup(popularity_ranks, ["place"])
    baskets = materialize(_build_baskets(client_products, catalogue.table))
    clients, mixture_weight = learn_tastes(baskets, tastes, steps)
    baskets = baskets.join(
        clients.select("client_ip", "taste", "voice").hint("merge"), "client_ip"
    )
    baskets = materialize(
        baskets.withColumn(
            "products", F.sum(size("places")).over(Window.partitionBy("client_ip"))
        )
    )

    cluster_aggs = [
        expr("sum(voice * size(places)) AS all_votes"),
        (F.max("products") + k).alias("depth"),
    ]
    cluster_stats = Lookup(baskets.groupBy("taste").agg(*cluster_aggs), ["taste"])
    # Products with no purchases in a cluster score on popularity alone, so only the most popular are candidates.
    product_weights = (
        baskets.select("taste", explode("places").alias("place"), "voice")
        .union(
            cluster_stats.table.select("taste", _explode_range(col("depth")), lit(0.0))
        )
        .groupBy("taste", "place")
        .agg(F.sum("voice").alias("votes"))
    )
    score = F.round(
        mixture_weight * col("votes") / col("all_votes")
        + (1 - mixture_weight) * col("share"),
        12,
    )
    scored = catalogue.join(
        cluster_stats.join(materialize(product_weights)), skewed=False
    )
    scored = scored.select(
        "taste", "depth", "place", "product_name", score.alias("score")
    )
    ranked = with_position(scored, ["taste"], [desc("score"), "place"], "position")
    cluster_rankings = Lookup(
        ranked.filter("position <= depth").drop("depth"), ["taste", "position"]
    )

    has_short_history = (col("products") == size("places")) & (
        col("products") <= _SHORT_HISTORY_LIMIT
    )
    recommendations = _recommend_in_row(
        baskets.filter(has_short_history), cluster_rankings, k
    )
    recommendations = recommendations.union(
        _recommend_by_join(baskets.filter(~has_short_history), cluster_rankings, k)
    )
    return recommendations.withColumnRenamed("product_name", "suggested_product")


def _build_baskets(client_products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Collect distinct product ids (``places``) into one row per ``client_ip``, or several rows for a hot key."""
    salt_buckets = salt_buckets_per_key(client_products, ["client_ip"])
    if salt_buckets is not None:
        # Salting by product can't spread repeat purchases of one product, so deduplicate hot clients first.
        client_products = client_products.filter(salt_buckets == 1).union(
            client_products.filter(salt_buckets > 1).distinct()
        )
    with_product_ids = Lookup(
        catalogue.select("product_name", "place"), ["product_name"]
    ).join(client_products)
    basket_key = xxhash64(
        "client_ip", col("place") % (1 if salt_buckets is None else salt_buckets)
    )
    # A client's purchases are spread across partitions, so map-side aggregation would only build one-element sets.
    repartitioned = with_product_ids.select(
        basket_key.alias("basket"), "client_ip", "place"
    ).repartition("basket")
    return (
        repartitioned.groupBy("basket", "client_ip")
        .agg(collect_set("place").alias("places"))
        .drop("basket")
    )


def _recommend_in_row(
    baskets: DataFrame, cluster_rankings: Lookup, k: int
) -> DataFrame:
    """Select the top ``k`` unpurchased products with array operations, for clients with a single small basket."""
    entries = sort_array(
        collect_list(struct("position", "place", "product_name", "score"))
    )
    top_products = (
        cluster_rankings.table.filter(col("position") <= _SHORT_HISTORY_LIMIT + k)
        .groupBy("taste")
        .agg(entries.alias("head"))
    )
    unpurchased = F.slice(
        array_except(F.slice("head_places", 1, size("places") + k), "places"), 1, k
    )
    return (
        Lookup(top_products.withColumn("head_places", col("head.place")), ["taste"])
        .join(baskets)
        .select(
            "client_ip",
            "head",
            "head_places",
            posexplode(unpurchased).alias("index", "place"),
        )
        .withColumn(
            "entry", expr("element_at(head, int(array_position(head_places, place)))")
        )
        .selectExpr(
            "client_ip",
            "index + 1 AS suggestion_rank",
            "entry.product_name",
            "entry.score",
        )
    )


def _recommend_by_join(
    baskets: DataFrame, cluster_rankings: Lookup, k: int
) -> DataFrame:
    """Select each client's top ``k`` unpurchased products with an anti-join, for histories of any size."""
    purchased = baskets.select("client_ip", explode("places").alias("place"))
    clients = baskets.select("client_ip", "taste", "products").distinct()
    # These rows are small but explode into many, so repartition explicitly to stop AQE coalescing them into one task.
    clients = clients.repartition(
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "client_ip"
    )
    candidates = clients.select(
        "client_ip", "taste", _explode_range(col("products") + k).alias("position")
    )
    unpurchased = cluster_rankings.join(candidates).join(
        purchased.hint("merge"), ["client_ip", "place"], "left_anti"
    )
    recommendations = top_k_per_group(
        unpurchased, ["client_ip"], ["position"], k, "suggestion_rank"
    )
    return recommendations.select(
        "client_ip", "suggestion_rank", "product_name", "score"
    )


def _explode_range(last: Column) -> Column:
    return explode(sequence(lit(1), last))


def _popularity(rows: DataFrame) -> DataFrame:
    """Return each ``product_name`` with its ``share`` of the rows."""
    counts, metrics = materialize_with_metrics(
        rows.groupBy("product_name").count(), rows=sum_or_zero("count")
    )
    return counts.select(
        "product_name", (col("count") / max(metrics["rows"], 1)).alias("share")
    )


def run_recommend_next_products(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Recommend the top ten next products for each product."""
    return recommend_next_products(Tables(spark, data_dir).purchases, train_until)


def run_recommend_for_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unpurchased products for each client."""
    return recommend_for_clients(Tables(spark, data_dir).purchases)

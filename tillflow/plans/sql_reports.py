"""Analyst-style Spark SQL queries that use the IP address functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.sql import register_address_functions
from tillflow.sources.tables import Tables

SIGNED_NETWORKS_QUERY = """
SELECT network,
       get_ip(network) AS ip,
       network_size,
       mask_ip(substring_index(network, '/', 1), network_size) AS masked_ip
FROM (SELECT network, get_network_size(network) AS network_size FROM (SELECT DISTINCT network FROM {blocks}))
WHERE network_size IS NOT NULL
"""

# Each client IP is masked to every prefix length in use, which allows an equi-join. Short prefixes would skew
# the join by mapping most clients to one key, so those few networks are replicated across 256 salted keys.
TOP_COUNTRIES_QUERY = """
WITH networks AS (
    SELECT network_size, ip, country_name, count(*) AS block_rows
    FROM (
        SELECT get_network_size(network) AS network_size, get_ip(network) AS ip, country_name
        FROM {blocks} JOIN {locations} USING (geoname_id)
    )
    WHERE country_name <> '' AND network_size IS NOT NULL
    GROUP BY ALL
),
salted_networks AS (
    SELECT *, explode(sequence(0, IF(network_size < 16, 255, 0))) AS salt FROM networks
),
clients AS (
    SELECT mask_ip(client_ip, 32) AS address,
           sum(product_price) FILTER (WHERE abs(product_price) < double('Infinity')) AS money_spent
    FROM {purchases}
    GROUP BY client_ip
),
probes AS (
    SELECT network_size,
           address & IF(network_size = 0, 0, shiftleft(-1, 32 - network_size)) AS ip,
           IF(network_size < 16, pmod(hash(address), 256), 0) AS salt,
           money_spent
    FROM (SELECT *, (SELECT collect_set(network_size) FROM networks) AS sizes FROM clients)
    LATERAL VIEW explode(sizes) AS network_size
)
SELECT country_name, sum(money_spent * block_rows) AS money_spent
FROM probes JOIN salted_networks USING (network_size, ip, salt)
GROUP BY country_name
ORDER BY money_spent DESC NULLS LAST, country_name
LIMIT {k}
"""


def parse_signed_networks(blocks: DataFrame) -> DataFrame:
    """Parse each distinct valid network into its signed ``ip``, ``network_size`` and ``masked_ip``."""
    register_address_functions(blocks.sparkSession)
    return blocks.sparkSession.sql(SIGNED_NETWORKS_QUERY, blocks=blocks)


def top_spending_countries_sql(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` countries by total spend using a single SQL statement."""
    spark = purchases.sparkSession
    register_address_functions(spark)
    return spark.sql(
        TOP_COUNTRIES_QUERY,
        purchases=purchases,
        blocks=blocks,
        locations=locations,
        k=k,
    )


def run_sql_address_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three IP address SQL functions and apply them to the CIDR blocks."""
    return parse_signed_networks(Tables(spark, data_dir).blocks)


def run_sql_top_spending_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10 countries by total spend, entirely in SQL."""
    tables = Tables(spark, data_dir)
    return top_spending_countries_sql(tables.purchases, tables.blocks, tables.locations)

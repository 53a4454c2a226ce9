"""Build the warehouse: external tables over the source files, intermediate ORC tables, and report exports.

All tables remain in the catalog for analysts, and the SQL IP address functions are registered for their use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.etl.geo_releases import load_release
from tillflow.etl.publishing import stack_reports
from tillflow.functions.sql import register_address_functions
from tillflow.plans.locating import price_by_block
from tillflow.plans.reports import (
    TOP_CATEGORIES,
    TOP_COUNTRIES,
    TOP_PRODUCTS,
    build_all_reports,
)
from tillflow.sinks.delimited import export_delimited, read_delimited
from tillflow.sources.day_folders import FileSinkTable, register_day_table
from tillflow.sources.tables import Tables
from tillflow.streaming.landing import land_lines
from tillflow.workspace import Workspace

PRODUCT_COUNTS_QUERY = """
SELECT product_category, product_name, count(*) AS purchase_count
FROM {purchases}
GROUP BY product_category, product_name
"""

TOP_CATEGORIES_QUERY = """
SELECT product_category, sum(IF(product_name IS NULL, 0, purchase_count)) AS purchase_count
FROM {product_counts}
GROUP BY product_category
ORDER BY purchase_count DESC, product_category
LIMIT {k}
"""

TOP_PRODUCTS_QUERY = """
SELECT * EXCEPT (place)
FROM (
    SELECT *, row_number() OVER best_first AS place
    FROM {product_counts}
    WINDOW best_first AS (PARTITION BY product_category ORDER BY purchase_count DESC, product_name)
)
WHERE place <= {k}
"""

# Networks are stored as signed integers so that analysts can compare them with the results of mask_ip.
COUNTRY_NETWORKS_QUERY = """
SELECT get_network_size(block.network) AS network_size, get_ip(block.network) AS network, place.country_name
FROM {blocks} AS block JOIN {locations} AS place USING (geoname_id)
WHERE place.country_name <> '' AND get_network_size(block.network) IS NOT NULL
"""

MATCHABLE_NETWORKS_QUERY = """
SELECT network & 4294967295 AS first_address, network_size, country_name
FROM {networks}
WHERE network & (shiftleft(1L, 32 - network_size) - 1) = 0
"""

TOP_COUNTRIES_QUERY = """
SELECT country_name, sum(money_spent) FILTER (WHERE abs(money_spent) < double('Infinity')) AS money_spent
FROM {prices}
GROUP BY country_name
ORDER BY money_spent DESC NULLS LAST, country_name
LIMIT {k}
"""


def build_warehouse(
    spark: SparkSession,
    purchases_root: str,
    blocks_path: str,
    locations_path: str,
    output_dir: str | None = None,
    database_name: str | None = None,
    multiline: bool = False,
    k: int = 10,
) -> DataFrame:
    """Rebuild the warehouse tables from day-partitioned purchases and geo files, and export the three reports.

    Purchases are read from ``yyyy/MM/dd`` or landing directories and parsed once into the ``purchases`` ORC
    table. The source files are not modified, so the build is idempotent. Reports are written under ``exports``
    in the output directory, ready for ``load_serving_tables``, and returned as a single DataFrame.
    """
    workspace = Workspace(spark, output_dir, database_name)
    register_address_functions(spark)
    day_table = register_day_table(
        spark, workspace.table_name("purchase_files"), purchases_root, multiline
    )
    day_table.register(day_table.days_on_disk())
    blocks = load_release(
        workspace, "geo_blocks", blocks_path, schemas.GEO_BLOCK, multiline
    )
    locations = load_release(
        workspace, "geo_locations", locations_path, schemas.GEO_LOCATION, multiline
    )

    def write_orc_table(name: str, df: DataFrame) -> DataFrame:
        return workspace.replace_table(name, df, "orc")

    purchases = write_orc_table("purchases", day_table.read())
    product_counts = write_orc_table(
        "product_counts", spark.sql(PRODUCT_COUNTS_QUERY, purchases=purchases)
    )
    top_products = write_orc_table(
        TOP_PRODUCTS, spark.sql(TOP_PRODUCTS_QUERY, product_counts=product_counts, k=k)
    )
    networks = write_orc_table(
        "country_networks",
        spark.sql(COUNTRY_NETWORKS_QUERY, blocks=blocks, locations=locations),
    )
    # The IP range join uses the DataFrame operator, since SQL can't choose its strategy from measured input sizes.
    matchable_networks = spark.sql(MATCHABLE_NETWORKS_QUERY, networks=networks)
    prices = write_orc_table(
        "price_with_countries", price_by_block(purchases, matchable_networks)
    )

    reports = {
        TOP_CATEGORIES: spark.sql(
            TOP_CATEGORIES_QUERY, product_counts=product_counts, k=k
        ),
        TOP_PRODUCTS: top_products,
        TOP_COUNTRIES: spark.sql(TOP_COUNTRIES_QUERY, prices=prices, k=k),
    }
    return _export_reports(reports, workspace)


def landed_lines_to_warehouse(
    lines: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    workspace: Workspace,
    k: int = 10,
) -> DataFrame:
    """Land a stream of ``raw_line`` values, register a table over the landed files and export the reports.

    The landed files are read and parsed once, without being copied. A rerun in the same workspace lands only
    new lines, however late they arrive, and reports on all landed data. Returns the exports as a single DataFrame.
    """
    landed_root = land_lines(lines, workspace).drain()
    landed_table = FileSinkTable(
        workspace.spark, workspace.table_name("purchase_files"), landed_root
    ).declare()
    landed_table.register(landed_table.days_on_disk())
    reports = build_all_reports(
        landed_table.read(), blocks, locations, k, count_unnamed=False
    )
    renamed = {
        name: report.withColumnRenamed("products_sold", "purchase_count")
        for name, report in reports.items()
    }
    return _export_reports(renamed, workspace)


def _export_reports(reports: dict[str, DataFrame], workspace: Workspace) -> DataFrame:
    """Overwrite each report's export directory, then read the exports back as a single DataFrame."""
    exported = {}
    for name, report in reports.items():
        export_dir = workspace.path(f"exports/{name}")
        export_delimited(report, export_dir)
        exported[name] = read_delimited(workspace.spark, export_dir, report.schema)
    return stack_reports(exported, "purchase_count")


def run_landed_lines_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the purchase line stream, register a warehouse table over the landed files and export the three reports."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return landed_lines_to_warehouse(
        tables.stream("purchase_lines"), tables.blocks, tables.locations, workspace
    )

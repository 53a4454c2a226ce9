"""Explicit input schemas. The library never infers a schema from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per unit sold. There is no primary key: identical rows are separate sales.
PURCHASE = _build_schema(
    product_name=StringType(),
    product_category=StringType(),
    product_price=DoubleType(),
    tstmp=StringType(),
    client_ip=StringType(),
)

# A raw purchase line as ingested by a receiver; received_at is in UTC.
PURCHASE_LINE = _build_schema(
    line_id=LongType(), received_at=TimestampNTZType(), raw_line=StringType()
)

# A raw line from a geo data release, with its position in the delivered data.
DELIVERED_LINE = _build_schema(line_id=LongType(), raw_line=StringType())

GEO_BLOCK = _build_schema(
    network=StringType(),
    geoname_id=LongType(),
    registered_country_geoname_id=LongType(),
    represented_country_geoname_id=LongType(),
    is_anonymous_proxy=BooleanType(),
    is_satellite_provider=BooleanType(),
    postal_code=StringType(),
    latitude=FloatType(),
    longitude=FloatType(),
    accuracy_radius=FloatType(),
)

GEO_LOCATION = _build_schema(
    geoname_id=LongType(),
    locale_code=StringType(),
    continent_code=StringType(),
    continent_name=StringType(),
    country_iso_code=StringType(),
    country_name=StringType(),
    subdivision_1_iso_code=StringType(),
    subdivision_2_name=StringType(),
    city_name=StringType(),
    metro_code=StringType(),
    time_zone=StringType(),
    is_in_european_union=BooleanType(),
)


def with_partition_column(schema: StructType) -> StructType:
    """Return ``schema`` with the ``purchase_date`` partition column appended."""
    return StructType([*schema.fields, StructField("purchase_date", DateType())])


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column typed as a string."""
    return _build_schema(**dict.fromkeys(schema.names, StringType()))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``, using a plan that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)

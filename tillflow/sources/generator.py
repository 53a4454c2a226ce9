"""Generate any number of synthetic purchases, in batch or as a stream, for load tests and demos."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, greatest, least, lit, translate

from tillflow.functions import ipv4
from tillflow.functions.draws import RowSampler
from tillflow.functions.text import is_non_empty
from tillflow.functions.times import interval
from tillflow.operators.joins import Lookup
from tillflow.operators.sequences import with_position
from tillflow.sources.tables import Tables

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class TrafficProfile:
    """Distribution parameters for the generated purchases.

    Prices are normally distributed and never negative. A purchase falls on one of ``days`` days from
    ``start``, normally distributed around ``peak`` after the start's time of day. Timestamps use the
    UTC offset of ``start``, or UTC if it is naive. IP addresses are sampled uniformly from the first
    ``address_count``, by default the lower half of the address space.
    """

    start: datetime
    seed: int = 0
    days: int = 7
    peak: timedelta = timedelta(hours=12)
    peak_deviation: timedelta = timedelta(hours=1)
    price_mean: float = 1000.0
    price_deviation: float = 100.0
    address_count: int = ipv4.ADDRESS_COUNT // 2


DEMO_TRAFFIC = TrafficProfile(start=datetime(2020, 3, 6))


class PurchaseGenerator:
    """Generates purchases deterministically from row ids. The same id and seed always yield the same purchase.

    ``products`` and ``categories`` are single-column vocabulary DataFrames, for example from ``read_lines``.
    Each purchase samples one value from each, uniformly and independently. An empty vocabulary yields null.
    """

    def __init__(
        self, products: DataFrame, categories: DataFrame, traffic: TrafficProfile
    ):
        self._spark = products.sparkSession
        self._traffic = traffic
        self._vocabularies = [
            _build_word_lookup(products, "product_name"),
            _build_word_lookup(categories, "product_category"),
        ]

    def table(self, amount: int = 100_000) -> DataFrame:
        """Generate a batch DataFrame of ``amount`` purchases."""
        return self.for_ids(self._spark.range(amount), "id")

    def stream(self, per_second: int = 20, amount: int | None = None) -> DataFrame:
        """Stream the same purchases as ``table`` at a fixed rate, emitting no more rows after ``amount``."""
        rate_df = (
            self._spark.readStream.format("rate")
            .option("rowsPerSecond", per_second)
            .load()
        )
        return self.for_ids(
            rate_df if amount is None else rate_df.filter(col("value") < amount),
            "value",
        )

    def for_ids(self, ids: DataFrame, id_column: str) -> DataFrame:
        """Generate one purchase per row of a batch or streaming DataFrame with unique integers in ``id_column``."""
        traffic = self._traffic
        sampler = RowSampler(self._traffic.seed, id_column)
        df = ids.select(id_column)
        for vocabulary in self._vocabularies:
            (join_key,) = vocabulary.keys
            sampled_index = sampler.below(join_key, vocabulary.summary["rows"]) + 1
            df = vocabulary.join(
                df.withColumn(join_key, sampled_index),
                "left",
                skewed=not df.isStreaming,
            )
        price = sampler.gaussian("price", traffic.price_mean, traffic.price_deviation)
        return df.select(
            "product_name",
            "product_category",
            greatest(price, lit(0.0)).alias("product_price"),
            self._time_text(sampler).alias("tstmp"),
            ipv4.number_to_ip(sampler.below("address", traffic.address_count)).alias(
                "client_ip"
            ),
        )

    def _time_text(self, sampler: RowSampler) -> Column:
        traffic = self._traffic
        base_time, fraction = traffic.start.isoformat(timespec="milliseconds").split(
            "."
        )
        sampled_second = sampler.gaussian(
            "time", traffic.peak.total_seconds(), traffic.peak_deviation.total_seconds()
        )
        clamped_second = least(
            greatest(floor(sampled_second), lit(0)), lit(_SECONDS_PER_DAY)
        )
        offset_seconds = (
            sampler.below("day", traffic.days) * _SECONDS_PER_DAY + clamped_second
        )
        timestamp = (
            lit(base_time).cast("timestamp_ntz")
            + interval(timedelta(seconds=1)) * offset_seconds
        )
        suffix = f".{fraction}" if traffic.start.tzinfo else f".{fraction}Z"
        return concat(translate(timestamp.cast("string"), " ", "T"), lit(suffix))


def build_generator_from_purchases(
    purchases: DataFrame, traffic: TrafficProfile
) -> PurchaseGenerator:
    """Build a generator that samples product names and categories from real purchases."""
    return PurchaseGenerator(
        purchases.select("product_name"), purchases.select("product_category"), traffic
    )


def _build_word_lookup(words: DataFrame, column: str) -> Lookup:
    """Build a lookup of the distinct non-empty words, keyed by their 1-based index in ascending order."""
    index_column = f"{column}_number"
    distinct_words = words.toDF(column).filter(is_non_empty(column)).distinct()
    return Lookup(
        with_position(distinct_words, [], [column], index_column), [index_column]
    )


def run_generate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic purchases with the input's row count and vocabulary, but no real sales or clients."""
    purchases = Tables(spark, data_dir).purchases
    return build_generator_from_purchases(purchases, DEMO_TRAFFIC).table(
        purchases.count()
    )

"""Stateful per-client streaming jobs: profiles, sessions and possible double charges.

These jobs avoid per-key state functions, which would send all purchases from a gateway IP to a single
task. Each micro-batch is aggregated in parallel and then merged with the affected state.
"""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, struct, when, year

from tillflow.functions.money import merge_totals, sales_totals
from tillflow.functions.times import epoch_millis, event_time, interval, time_bucket
from tillflow.operators.days import collect_distinct_days
from tillflow.operators.evaluation import materialize, with_pushdown_barrier
from tillflow.operators.joins import Lookup
from tillflow.operators.sequences import with_session, with_previous_time
from tillflow.plans.clients import (
    SESSION_GAP,
    time_span_aggregates,
    aggregate_partial_sessions,
)
from tillflow.plans.purchase_views import (
    filter_has_client,
    filter_has_product,
    filter_valid_time,
)
from tillflow.sinks.day_log import DailyBatchLog
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sinks.span_table import IntervalTable
from tillflow.sources.tables import Tables
from tillflow.streaming.serving import LiveTable, start_keyed_sink, start_table_sink
from tillflow.workspace import Workspace

REPEAT_WINDOW = timedelta(minutes=10)


def stream_client_profiles(
    purchases: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveTable:
    """Maintain each client's totals, first and last event time, and most recently purchased category.

    Ties on the latest event time resolve to the smallest non-null category.
    """
    category = col("product_category")
    sort_key = struct(-epoch_millis("event_time"), category.isNull(), category)
    last_category = F.min(when(col("event_time").isNotNull(), sort_key))[
        "product_category"
    ]
    profiles = (
        with_pushdown_barrier(
            filter_has_client(purchases), event_time=event_time("tstmp")
        )
        .groupBy("client_ip")
        .agg(
            *sales_totals(),
            *time_span_aggregates("event_time", "event_time"),
            last_category.alias("last_category"),
        )
    )
    return start_keyed_sink(
        profiles, workspace, "client_profiles", ["client_ip"], every
    )


def stream_client_sessions(
    purchases: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> LiveTable:
    """Maintain each client's sessions, including open ones.

    Each batch is sessionized together with the stored sessions from days within ``gap`` of its purchases; other days
    are neither read nor written. Sessions that a late purchase extends or bridges are replaced by the merged session.
    """

    def merge_sessions(
        session_table: IntervalTable, batch_id: int, batch_df: DataFrame
    ) -> None:
        partial_sessions = aggregate_partial_sessions(batch_df, gap)
        affected_parts = []
        if not session_table.is_new():
            partial_sessions = materialize(partial_sessions)
            start = col("first_time") - interval(gap)
            end = col("last_time") + interval(gap)
            dates = partial_sessions.select(
                explode(sequence(start.cast("date"), end.cast("date"))).alias(
                    "purchase_date"
                )
            )
            affected_parts = session_table.parts_on(
                collect_distinct_days(
                    dates.filter(year("purchase_date").between(MINYEAR, MAXYEAR))
                )
            )
        sessionized = with_session(
            partial_sessions.unionByName(session_table.read(affected_parts)),
            ["client_ip"],
            gap,
        )
        merged = sessionized.groupBy("client_ip", "session_number").agg(
            *time_span_aggregates(), *merge_totals()
        )
        session_table.replace_parts(batch_id, affected_parts, merged)

    schema = "client_ip string, first_time timestamp_ntz, last_time timestamp_ntz, purchases bigint, money_spent double"
    table = IntervalTable(workspace.spark, workspace.path("client_sessions"), schema)
    return start_table_sink(
        purchases, workspace, "client_sessions", table, every, merge_sessions
    )


def stream_repeat_purchases(
    purchases: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    lookback: timedelta = REPEAT_WINDOW,
) -> LiveTable:
    """Flag purchases of a product that the same client bought strictly earlier, within ``lookback``.

    A late-arriving purchase can turn any past purchase into a repeat, so all are kept in a day-partitioned log.
    Each batch reads only the affected days, filtered to its own (client, product) keys in the same or adjacent
    time buckets. That is enough to compute both its new flags and any existing flags that it changes.
    """
    client_product_keys = ["client_ip", "product_name"]
    event_keys = [*client_product_keys, "event_time"]
    log_schema = "client_ip string, product_name string, event_time timestamp_ntz"
    purchase_log = DailyBatchLog(
        workspace.spark, workspace.path("purchase_log"), log_schema
    )

    def flag_repeats(table: KeyedTable, batch_id: int, batch_df: DataFrame) -> None:
        valid_df = filter_valid_time(filter_has_product(filter_has_client(batch_df)))
        days = purchase_log.write(
            batch_id,
            valid_df.withColumn("purchase_date", col("event_time").cast("date")),
        )
        history = purchase_log.read_around(days, lookback)
        if not table.is_new():
            history = history.withColumn("slot", time_bucket("event_time", lookback))
            buckets = explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
            affected_keys = (
                history.filter(col("batch") == batch_id)
                .select(*client_product_keys, buckets)
                .distinct()
            )
            history = Lookup(affected_keys, [*client_product_keys, "slot"]).join(
                history, "left_semi"
            )
        counts = history.groupBy(*event_keys).agg(count("*").alias("purchases"))
        repeats = with_previous_time(
            counts, client_product_keys, "event_time", lookback
        ).filter(col("time_before").isNotNull())
        table.upsert(
            batch_id, repeats.withColumnRenamed("time_before", "previous_time")
        )

    schema = f"{log_schema}, previous_time timestamp_ntz, purchases bigint"
    return start_keyed_sink(
        purchases,
        workspace,
        "repeat_purchases",
        event_keys,
        every,
        flag_repeats,
        schema,
    )


def run_stream_client_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running profile per client IP."""
    purchases = Tables(spark, data_dir).stream("purchases")
    return stream_client_profiles(
        purchases, Workspace(spark, output_dir), every
    ).drain()


def run_stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each client's sessions, merging those that a late purchase bridges."""
    purchases = Tables(spark, data_dir).stream("purchases")
    return stream_client_sessions(
        purchases, Workspace(spark, output_dir), every
    ).drain()


def run_stream_repeat_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag purchases repeated within ten minutes as possible double charges."""
    purchases = Tables(spark, data_dir).stream("purchases")
    return stream_repeat_purchases(
        purchases, Workspace(spark, output_dir), every
    ).drain()

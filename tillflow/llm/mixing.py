"""Mix sources to target weights using systematic sampling.

Each document has a fractional expected copy count. Within a source, a running sum of these counts from a random
offset assigns each document an interval, and the document is emitted once per integer its interval crosses
(Madow, "On the theory of systematic sampling", 1949). Documents are sorted by size, so all sizes are sampled
proportionally and a source deviates from its target by at most about the size of its largest document.

Only IDs and sizes are sorted, and range partitioning spreads a large source across many tasks. Texts are
shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tillflow.llm.frames import WORD_PATTERN, AliasedInput
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup
from tillflow.operators.sequences import with_position, with_running_sums

Weights = Mapping[str | None, float] | Sequence[float]

# Copy counts are summed as fixed-point integers at this scale, so sums don't depend on the order of addition.
_COPY_SCALE = 1 << 24
_ROW_KEY = ["id", "content"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and the ``copies`` to emit.

    ``budget`` times the total word count is allocated across sources by ``weights``: either a mapping, in which
    missing sources have zero weight, or a sequence that is cycled over the sources in code point order. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed to other sources.

    Null is treated as its own source and sorts last. A null text has size 0, and a source with no words gets no
    copies. Duplicate rows and rows with a null ID are sampled as separate documents. Ties in size are broken
    by a hash of ``seed`` and the ID, so the result is independent of partitioning.
    """
    aliased = AliasedInput(docs)
    text = aliased.text(text_col)
    source = aliased[source_col].cast("string")
    keyed_df = aliased.rows.withColumns(
        {"id": aliased.sortable_id(id_col), "content": xxhash64(source, text)}
    )
    word_count = regexp_count(text, lit(WORD_PATTERN)).cast("long")
    sizes_df = keyed_df.select(
        *_ROW_KEY, source.alias("source"), word_count.alias("size")
    )
    sizes_df = materialize(
        sizes_df.groupBy(*sizes_df.columns).agg(count("*").alias("repeats"))
    )

    sources_df = sizes_df.groupBy("source").agg(
        F.sum(col("size") * col("repeats")).alias("source_size")
    )
    targets_df = compute_source_targets(sources_df, weights, budget, max_copies)
    scaled_rate = coalesce(
        F.round(try_divide("target", "source_size") * _COPY_SCALE).cast("long"), lit(0)
    )
    rates_df = Lookup(targets_df.withColumn("due", scaled_rate), ["source"]).join(
        sizes_df
    )
    rates_df = rates_df.withColumn("lot", xxhash64(lit(seed), "id"))
    cumulative_df = with_running_sums(
        rates_df, ["source"], ["size", "lot", *_ROW_KEY], {"end": expr("due * repeats")}
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(_COPY_SCALE))
    intervals_df = cumulative_df.select(
        *_ROW_KEY,
        "size",
        "source_size",
        "target",
        "due",
        (col("end") + offset).alias("end"),
    )

    # Duplicate rows share one interval, so give each its own subinterval.
    duplicate_index = row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("id")) - 1
    plan_df = Lookup(intervals_df, _ROW_KEY).join(keyed_df, skewed=False)
    plan_df = plan_df.withColumn("end", col("end") - duplicate_index * col("due"))
    copy_count = expr(f"`end` div {_COPY_SCALE} - (`end` - due) div {_COPY_SCALE}")
    return aliased.restore(plan_df, "size", "source_size", "target", copies=copy_count)


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the copy count ``plan_mix`` computes for the same arguments."""
    aliased = AliasedInput(docs)
    default_cols = {"id_col": "doc_id", "source_col": "source", "text_col": "text"}
    options |= {
        option: aliased.alias_of(options.get(option, name))
        for option, name in default_cols.items()
    }
    plan_df = plan_mix(aliased.rows, weights, **options)
    return aliased.restore(
        plan_df.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def compute_source_targets(
    sources_df: DataFrame, weights: Weights, budget: float, max_copies: float
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    Uses water-filling: every source gets the same number of words per unit of weight, up to its cap, and that
    level is raised until no further source is capped. Each iteration runs one small aggregation, so the
    sources are never collected to the driver.
    """
    weighted_df = materialize(_with_weight(sources_df, weights))
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = weighted_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return weighted_df.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = next_level


def _with_weight(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    numbered_df = with_position(sources_df, [], [asc_nulls_last("source")], "position")
    weight_array = array(*[lit(float(weight)) for weight in weights])
    return numbered_df.withColumn(
        "weight", weight_array[(col("position") - 1) % len(weights)]
    )

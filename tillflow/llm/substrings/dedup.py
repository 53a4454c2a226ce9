"""Exact substring deduplication on Spark, using bucketed suffix sorting.

1. Hash-partition the documents into shards of a few megabytes. This is the only shuffle of full texts,
   except for rows with a skewed id, which are ranked first so that they can be spread across shards.
2. Count each shard's suffix runs per bucket. A bucket with a single run in the whole corpus has no
   duplicates and is pruned, which eliminates nearly all unique text.
3. For each remaining run, emit a text segment covering the prefixes of its suffixes. Skewed buckets are
   split by longer anchors, up to the full substring length, so no bucket has many distinct segments.
4. Mark segments that equal an earlier one as duplicates. Batch the rest into blocks and suffix-sort them
   bucket by bucket; among adjacent suffixes with the same prefix, all but the earliest are duplicates.
5. Cogroup the duplicate spans with their shard and remove them from the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.llm.arrays import (
    split_by_weight,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tillflow.llm.batches import add_library_to_worker_path, rebatch_by_key
from tillflow.llm.frames import AliasedInput
from tillflow.llm.substrings.buckets import MAX_LENGTH, SuffixRuns, bucket_suffixes
from tillflow.llm.substrings.difference_cover import SuffixSorter
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup
from tillflow.operators.sequences import with_position

_SEGMENT_SCHEMA = "shard int, row int, start int, end int, id long, rank long, bucket long, bytes binary"
_SPAN_SCHEMA = "shard int, row int, start int, end int"
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)

_ROW_OVERHEAD_BYTES = 64
_SHARDS_PER_TASK = 4
# Rows with the same id are colocated unless they exceed this fraction of a shard's bytes.
_MAX_SHARD_FRACTION_PER_ID = 1 / 8
_BLOCK_BYTES = 1 << 20
_SUFFIXES_PER_SORT = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 4 << 20,
    crowded_runs: tuple[int, int] = (1 << 10, 1 << 16),
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings never cross document boundaries, may
    overlap their earlier occurrence, and are compared bytewise on the original input. Adds ``removed_spans``,
    the maximal removed spans as end-exclusive UTF-8 offsets, and ``kept_bytes``, the remaining text.
    A span boundary may split a multibyte character; use ``make_valid_utf8`` to convert the remainder to text.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null ids sort last. Rows with
    the same id are ordered by text, so among duplicate rows only the first keeps its text.

    ``crowded_runs`` holds the run counts above which a bucket is split partially and fully. Both it and
    ``shard_bytes`` only bound task memory and don't affect the result.
    """
    if not 8 <= length <= MAX_LENGTH:
        raise ValueError(f"the length must be between 8 and {MAX_LENGTH} bytes")
    add_library_to_worker_path(docs.sparkSession)
    aliased = AliasedInput(docs)
    text_alias = aliased.alias_of(text_col)
    df = aliased.rows.withColumns(
        {
            text_alias: aliased[text_col].cast("string"),
            "id": aliased.sortable_id(id_col),
        }
    )
    df = _with_shard(df, text_alias, shard_bytes)
    # All three steps read the same columns, so Spark shuffles them once and reuses the exchange.
    shards = df.groupBy("shard")

    run_counts = shards.applyInArrow(
        lambda table: _Shard(table, text_alias, length).tally(),
        "shard int, bucket long, runs long",
    )
    bucket_totals = run_counts.withColumn(
        "runs", F.sum("runs").over(Window.partitionBy("bucket"))
    ).filter("runs > 1")
    segments = shards.cogroup(bucket_totals.groupBy("shard")).applyInArrow(
        lambda table, buckets: _Shard(table, text_alias, length).segments(
            buckets, crowded_runs
        ),
        _SEGMENT_SCHEMA,
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduped_df = shards.cogroup(
        _find_duplicate_spans(segments, length).groupBy("shard")
    ).applyInArrow(
        lambda table, spans: _Shard(table, text_alias, length).without(spans),
        StructType([*df.schema, *result_schema]),
    )
    return aliased.restore(deduped_df, *result_schema.names)


def _with_shard(df: DataFrame, text_col: str, shard_bytes: int) -> DataFrame:
    """Add ``shard`` and ``rank``. The rank orders and salts the rows of a skewed id, and is 0 for other rows."""
    row_bytes = (
        coalesce(octet_length(text_col), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    is_skewed = (count("*") > 1) & (
        F.sum(row_bytes) > shard_bytes * _MAX_SHARD_FRACTION_PER_ID
    )
    id_stats = df.groupBy("id").agg(
        F.sum(row_bytes).alias("size"), is_skewed.alias("is_crowded")
    )
    total_bytes, has_skew = id_stats.agg(F.sum("size"), bool_or("is_crowded")).first()
    ranked_df = df.withColumn("rank", lit(0).cast("long"))
    if has_skew:
        skewed_ids = Lookup(id_stats.filter("is_crowded").select("id"), ["id"])
        # The serial number lets range partitioning split identical rows. Materialize it to keep it stable on retries.
        skewed_df = materialize(
            skewed_ids.join(df, "left_semi").withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        skewed_df = with_position(skewed_df, ["id"], [text_col, "serial"], "rank").drop(
            "serial"
        )
        ranked_df = skewed_ids.join(ranked_df, "left_anti").unionByName(skewed_df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes), _SHARDS_PER_TASK * num_partitions
    )
    return ranked_df.withColumn(
        "shard", pmod(xxhash64("id", "rank"), lit(num_shards)).cast("int")
    )


def _find_duplicate_spans(segments: DataFrame, length: int) -> DataFrame:
    """Return duplicate spans covering all or part of a segment. Segments with null ``bytes`` are known duplicates."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_duplicates_in_block(block, length)
            for block in rebatch_by_key(batches, "bucket", "size", _BLOCK_BYTES)
        )

    prev_bytes = lag("bytes").over(
        Window.partitionBy("bucket").orderBy("bytes", "id", "rank", "row", "start")
    )
    flagged_df = segments.withColumn(
        "is_new", col("bytes").isNotNull() & ~col("bytes").eqNullSafe(prev_bytes)
    )
    distinct_df = (
        flagged_df.filter("is_new")
        .withColumn("size", F.length("bytes"))
        .sortWithinPartitions("bucket")
    )
    partial_spans = distinct_df.mapInArrow(process_partition, _SPAN_SCHEMA)
    return partial_spans.union(
        flagged_df.filter("NOT is_new").select(*partial_spans.columns)
    )


def _find_duplicates_in_block(block: pa.Table, length: int) -> pa.RecordBatch:
    """Return the spans of a block's segments whose substrings also occur earlier in the same bucket."""
    text, offsets = flatten_bytes(block["bytes"])
    shards, rows, starts, ids, ranks = (
        block[name].to_numpy() for name in ("shard", "row", "start", "id", "rank")
    )
    corpus_ranks = np.argsort(np.lexsort((starts, rows, ranks, ids)))
    counts = np.diff(offsets) - length + 1
    sorter = SuffixSorter(text)
    is_duplicate = np.zeros(len(text), bool)

    bucket_offsets = np.append(find_run_starts(block["bucket"].to_numpy()), len(block))
    for buckets in split_by_weight(
        np.diff(lengths_to_offsets(counts)[bucket_offsets]), _SUFFIXES_PER_SORT
    ):
        chunk = slice(bucket_offsets[buckets.start], bucket_offsets[buckets.stop])
        suffixes = concat_ranges(offsets[chunk], counts[chunk])
        order = sorter.argsort(suffixes)
        order_keys = (np.repeat(corpus_ranks[chunk], counts[chunk]) << 32 | suffixes)[
            order
        ]
        suffixes = suffixes[order]
        group_starts = np.flatnonzero(
            np.append(True, ~sorter.share_prefix(suffixes[:-1], suffixes[1:], length))
        )
        is_duplicate[suffixes] = order_keys > np.repeat(
            np.minimum.reduceat(order_keys, group_starts),
            np.diff(group_starts, append=len(order_keys)),
        )

    match_starts, match_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(offsets, match_starts, side="right") - 1
    shift = starts[segment_idx] - offsets[segment_idx]
    return _span_batch(
        shards[segment_idx],
        rows[segment_idx],
        match_starts + shift,
        match_ends + shift + length - 1,
    )


def _span_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, pa.int32()) for column in columns],
        ["shard", "row", "start", "end"],
    )


class _Shard:
    """The documents of one shard, sorted in corpus order. A document's ``row`` is its index in that order."""

    def __init__(self, docs: pa.Table, text_col: str, length: int):
        self.docs = docs.sort_by(
            [("id", "ascending"), ("rank", "ascending"), (text_col, "ascending")]
        )
        self.number = docs["shard"][0].as_py()
        self.length = length
        self.data, self.offsets = flatten_bytes(self.docs[text_col])

    def tally(self) -> pa.Table:
        """Count the shard's suffix ``runs`` per ``bucket``."""
        buckets, counts = np.unique(self._runs().buckets, return_counts=True)
        return pa.table(
            {
                "shard": np.full(len(counts), self.number, np.int32),
                "bucket": buckets,
                "runs": counts,
            }
        )

    def segments(
        self, bucket_totals: pa.Table, crowded_runs: tuple[int, int]
    ) -> pa.Table:
        """Return segments for the buckets in ``bucket_totals``. Duplicates within the shard have null ``bytes``."""
        runs = self._runs()
        sizes = (
            bucket_totals["runs"]
            .take(pc.index_in(runs.buckets, bucket_totals["bucket"]))
            .fill_null(0)
            .to_numpy()
        )
        runs = runs[sizes > 0]
        skew_levels = np.searchsorted(crowded_runs, sizes[sizes > 0])
        batches, duplicates = [], []
        for level, anchor_length in enumerate(
            (None, max(self.length - 7, 8), self.length)
        ):
            unique_runs, texts, duplicate_runs = self._distinct(
                runs[skew_levels == level]
            )
            duplicates.append(duplicate_runs)
            if anchor_length:
                unique_runs, texts, duplicate_runs = self._distinct(
                    self._divided(unique_runs, texts, anchor_length)
                )
                duplicates.append(duplicate_runs)
            batches.append(
                self._segment_batch(
                    unique_runs.starts,
                    unique_runs.ends(self.length),
                    unique_runs.buckets,
                    texts,
                )
            )
        starts, ends = self._merged(
            np.concatenate([dup.starts for dup in duplicates]),
            np.concatenate([dup.ends(self.length) for dup in duplicates]),
        )
        synthetic_buckets = starts << 32 | self.number
        batches.append(
            self._segment_batch(
                starts, ends, synthetic_buckets, pa.nulls(len(starts), pa.binary())
            )
        )
        return pa.Table.from_batches(batches)

    def without(self, spans: pa.Table) -> pa.Table:
        """Remove ``spans`` and return the documents with ``removed_spans`` and ``kept_bytes`` appended."""
        doc_offsets = self.offsets[spans["row"].to_numpy()]
        starts, ends = self._merged(
            doc_offsets + spans["start"].to_numpy(),
            doc_offsets + spans["end"].to_numpy(),
        )
        doc_offsets = self.offsets[self._rows_at(starts)]
        span_offsets = np.searchsorted(starts, self.offsets)
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        interval_lengths = np.diff(
            np.stack((starts, ends), axis=1).ravel(), prepend=0, append=len(self.data)
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        kept_texts = to_binary_array(
            kept_bytes, self.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        with_spans = self.docs.append_column(
            "removed_spans", pa.ListArray.from_arrays(span_offsets, removed_spans)
        )
        return with_spans.append_column("kept_bytes", kept_texts.cast(pa.binary()))

    def _runs(self) -> SuffixRuns:
        return bucket_suffixes(
            self.data, self.offsets, self.length, max(self.length // 3 - 1, 8)
        )

    def _distinct(self, runs: SuffixRuns) -> tuple[SuffixRuns, pa.Array, SuffixRuns]:
        """Deduplicate runs by segment bytes, returning the first occurrences, their segments and the duplicates."""
        text, first_seen = self.data.tobytes(), {}
        for index, (start, end) in enumerate(
            zip(runs.starts.data, runs.ends(self.length).data, strict=True)
        ):
            first_seen.setdefault(text[start:end], index)
        is_first = np.zeros(len(runs.starts), bool)
        is_first[list(first_seen.values())] = True
        return runs[is_first], pa.array(list(first_seen), pa.binary()), runs[~is_first]

    def _divided(
        self, runs: SuffixRuns, texts: pa.Array, anchor_length: int
    ) -> SuffixRuns:
        """Redistribute the same suffixes into smaller buckets using longer anchors."""
        data, offsets = flatten_bytes(texts)
        sub_runs = bucket_suffixes(data, offsets, self.length, anchor_length)
        parents = np.searchsorted(offsets, sub_runs.starts, side="right") - 1
        return SuffixRuns(
            sub_runs.starts - offsets[parents] + runs.starts[parents],
            sub_runs.counts,
            sub_runs.buckets,
        )

    def _merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans of the shard's bytes without crossing document boundaries."""
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_first = starts > np.roll(ends, 1)
        is_first[find_run_starts(self._rows_at(starts))] = True
        return starts[is_first], ends[np.roll(is_first, -1)]

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def _segment_batch(
        self, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        rows = self._rows_at(starts)
        doc_offsets = self.offsets[rows]
        spans = _span_batch(
            np.full(len(rows), self.number),
            rows,
            starts - doc_offsets,
            ends - doc_offsets,
        )
        order_cols = {
            name: pa.array(self.docs[name].to_numpy()[rows]) for name in ("id", "rank")
        }
        extra_cols = {**order_cols, "bucket": pa.array(buckets), "bytes": texts}
        return pa.record_batch(
            [*spans.columns, *extra_cols.values()], [*spans.column_names, *extra_cols]
        )

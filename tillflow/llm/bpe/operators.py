"""BPE encoding and decoding for DataFrames. Both are narrow transformations and require no shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tillflow.llm.batches import with_computed_columns
from tillflow.llm.bpe.transducer import CHUNK_BYTES, Transducer
from tillflow.llm.vocabularies import read_vocabulary

_PACKED_ID_DTYPE = np.dtype("<u4")


def encode_texts(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    ``tokenizer_path`` points to a byte-level BPE tokenizer file in that library's format. Special token strings
    in the text are encoded as those tokens. IDs are returned as an array or, if ``packed``, as a binary of
    little-endian uint32 values, the format that training jobs read. Null or empty text produces no tokens, and
    nothing is truncated.

    ``round_trip`` also adds ``decoded``, as ``decode_tokens`` would, but without a second Python worker per task.
    """
    transducer = _broadcast_transducer(df.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = transducer.value.encode(*flatten_bytes(texts))
        if packed:
            token_ids = to_binary_array(
                ids.astype(_PACKED_ID_DTYPE), offsets * _PACKED_ID_DTYPE.itemsize
            )
        else:
            token_ids = pa.ListArray.from_arrays(offsets, ids)
        encoded = [token_ids, np.diff(offsets)]
        return (
            [*encoded, _decode_batch(transducer.value, token_ids)]
            if round_trip
            else encoded
        )

    ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(
        df,
        text_col,
        encode_batch,
        f"{ddl}, decoded string" if round_trip else ddl,
        CHUNK_BYTES,
    )


def decode_tokens(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or unpacked token IDs, including special tokens, into a ``decoded`` column.

    Invalid UTF-8 is replaced with U+FFFD. Null and unknown IDs are skipped, and a null list is treated as empty.
    """
    transducer = _broadcast_transducer(df.sparkSession, tokenizer_path)
    return with_computed_columns(
        df,
        ids_col,
        lambda ids: [_decode_batch(transducer.value, ids)],
        "decoded string",
    )


def _decode_batch(transducer: Transducer, token_ids: pa.Array) -> list[str]:
    if pa.types.is_nested(token_ids.type):
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        sequences = np.split(
            token_ids.flatten().fill_null(-1).to_numpy(), offsets[1:-1]
        )
    else:
        sequences = [
            np.frombuffer(ids or b"", _PACKED_ID_DTYPE) for ids in token_ids.to_pylist()
        ]
    return ["".join(transducer.decode(ids)) for ids in sequences]


def _broadcast_transducer(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[Transducer]:
    """Broadcast the prebuilt lookup tables (a few integers per token), so that workers don't parse the file."""
    return spark.sparkContext.broadcast(
        Transducer.from_json(read_vocabulary(tokenizer_path))
    )

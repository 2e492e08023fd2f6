"""Encode documents as BPE token ids and decode them, matching the ``tokenizers`` library.

No special tokens are added, and there is no truncation or padding. Rows are processed
independently, so there is no shuffle and duplicates are preserved. Null text is treated as empty
and produces no tokens. Null and unknown ids are skipped when decoding. Output columns are appended
to those in ``keep`` (default: all), replacing any with the same name.
"""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boroscope.llm.batches import WorkerSingleton, map_texts
from boroscope.llm.codec import Codec
from boroscope.llm.spans import to_binary_array, sizes_to_offsets


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_codec(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton[Codec]:
    """Broadcast a tokenizer file as a per-worker codec. Only the driver needs the file."""
    return WorkerSingleton(
        spark, Codec, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def encode(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column."""
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = codec.get().encode(texts)
        return {"token_ids": pa.ListArray.from_arrays(offsets, ids)}

    return map_texts(docs, encode_batch, "token_ids array<int>", keep)


def decode(
    encoded_docs: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column."""
    codec = broadcast_codec(encoded_docs.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> dict[str, pa.Array]:
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return {
            "decoded": codec.get().decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        }

    return map_texts(
        encoded_docs, decode_batch, "decoded string", keep, [col("token_ids")]
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` stores the ids as little-endian 32-bit integers for a data loader to memory-map.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        ids, offsets = codec.get().encode(texts)
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": to_binary_array(ids.astype("<u4"), offsets),
            "decoded": codec.get().decode(ids, offsets),
        }

    return map_texts(
        docs,
        round_trip_batch,
        "n_tokens bigint, packed_ids binary, decoded string",
        keep,
    )

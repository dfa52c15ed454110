"""Helpers for running NumPy code over a text column in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from paysieve.llm.arrays import sizes_to_bounds, chunks_by_size

# Word delimiters: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Word offsets for a batch of texts. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    data: bytes  # The concatenated texts, each followed by a space.
    text_starts: np.ndarray  # Start offset of each text in `data`.
    starts: np.ndarray  # Start offset of each word in `data`.
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        data = b" ".join([*texts, b""])
        in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        text_bounds = sizes_to_bounds([len(text) + 1 for text in texts])
        return cls(
            data,
            text_bounds[:-1],
            starts,
            ends - starts,
            starts.searchsorted(text_bounds),
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each occurrence's index."""
        buffers = [
            sizes_to_bounds(self.lengths),
            self.data.translate(None, WHITE_SPACE),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, which compare exactly under any collation. Null becomes empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_chunks(
    texts: pa.Array, row_indices: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts at `row_indices` in chunks that exceed `chunk_bytes` by at most one text."""
    for chunk in chunks_by_size(
        pc.binary_length(texts).to_numpy()[row_indices] + 1, chunk_bytes
    ):
        yield texts.take(row_indices[chunk]).to_pylist()


def map_text_batches(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to batches of UTF-8 texts, producing one `return_type` value per text.

    Texts of similar length are batched together.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        order = np.argsort(pc.binary_length(texts).to_numpy(), kind="stable")
        values = [func(chunk) for chunk in iter_text_chunks(texts, order, chunk_bytes)]
        return pa.concat_arrays(values).take(np.argsort(order))

    # The UDF is deterministic, but this flag stops Spark from re-evaluating it for a later filter.
    return arrow_udf(process_batch, return_type).asNondeterministic()(to_utf8(text))

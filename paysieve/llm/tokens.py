"""Tokenization and token counting with a pretrained byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from paysieve.llm.texts import map_text_batches

# GPT-2 style pre-tokenization pattern, applied before BPE merges. Alternatives that need no
# lookahead are grouped so that they can be matched without backtracking.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# The regex engine overflows its stack on a run of a million characters of the same class.
_CHARACTERS_AT_ONCE = 250_000


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer that appends one `end_of_text` token to every text, even if null or empty."""

    encoding: tiktoken.Encoding

    @classmethod
    def load(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a `.tiktoken` file once on the driver, so executors do not need a copy."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding_kwargs = {
            "pat_str": pattern,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return cls(tiktoken.Encoding(rank_file, **encoding_kwargs))

    @property
    def end_of_text(self) -> int:
        return self.encoding.n_vocab

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if all ids fit, otherwise uint32."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text."""

        def count_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [sum(map(len, self._encode(text))) for text in texts], pa.int64()
            )

        return map_text_batches(count_batch, "long", text)

    def ids(self, text: Column | str) -> Column:
        """Return the token ids as one binary value that a data loader can use without decoding."""

        def encode_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [b"".join(map(self.to_bytes, self._encode(text))) for text in texts]
            )

        return map_text_batches(encode_batch, "binary", text)

    def to_bytes(self, ids: list[int]) -> bytes:
        return np.fromiter(ids, self.id_type, len(ids)).tobytes()

    def from_bytes(self, ids: bytes) -> list[int]:
        return np.frombuffer(ids, self.id_type).tolist()

    def _encode(self, content: bytes) -> Iterator[list[int]]:
        """Encode in chunks, ending at word boundaries where possible to avoid splitting tokens."""
        text, start = content.decode(errors="replace"), 0
        while start < len(text):
            chunk = text[start : start + _CHARACTERS_AT_ONCE]
            if start + len(chunk) < len(text):
                chunk = chunk.rpartition(" ")[0].rstrip() or chunk
            yield self.encoding.encode_ordinary(chunk)
            start += len(chunk)
        yield [self.end_of_text]

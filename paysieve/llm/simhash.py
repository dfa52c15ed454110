"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from paysieve.llm.byte_index import find_similar_pairs
from paysieve.llm.rows import ROW_COLUMN, pack_rows, split_by_bloom_filter, unpack_rows
from paysieve.llm.texts import map_text_batches
from paysieve.operators.graph import connected_components
from paysieve.operators.joins import lookup_join
from paysieve.operators.keys import deduplicate_by_key
from paysieve.workspace import materialize, materialize_and_release

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535  # The maximum value of a 16-bit counter.


@dataclass(frozen=True)
class SimHash:
    """Groups texts into connected components, linking fingerprints within `max_distance` bits.

    A-Z are lowercased and words are split on ASCII whitespace. Every shingle counts, including
    repeats; a text with fewer than `shingle_words` words is a single shingle. Null, empty and blank
    texts have fingerprint zero, which is matched like any other.
    """

    shingle_words: int = 3
    max_distance: int = 2
    id_column: str = "doc_id"
    text_column: str = "text"

    def fingerprint(self, text: Column | str) -> Column:
        """Return a long with the bits that are set in over half of the shingles' XXH64 hashes."""
        shingle_words = self.shingle_words

        def fingerprint_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [_compute_fingerprint(text, shingle_words) for text in texts],
                pa.int64(),
            )

        return map_text_batches(fingerprint_batch, "long", text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `fingerprint`, `component_id`, `component_size` and `label`.

        `component_id` is the group's smallest id, null only if all its ids are null. `label` is its
        smallest fingerprint, which uniquely identifies the group. Fingerprints are deduplicated for
        the search, so exact duplicates are never expanded into pairs.
        """
        fingerprint = self.fingerprint(self.text_column).alias("fingerprint")
        fingerprints = materialize(
            docs.select(col(self.id_column).alias("id"), fingerprint)
        )
        edges = find_similar_pairs(
            fingerprints.select("fingerprint"), self.max_distance, as_stars=True
        )
        components = connected_components(edges)
        component_lookup = components.select(
            col("node").alias("fingerprint"), "component"
        )

        label = coalesce("component", "fingerprint").alias("label")
        labelled = lookup_join(
            fingerprints, component_lookup, ["fingerprint"], spread_by=["id"]
        )
        labelled = materialize_and_release(
            labelled.select("id", "fingerprint", label), fingerprints, components
        )
        by_label = labelled.groupBy("label")
        group_stats = by_label.agg(F.min("id").alias("first"), count("*").alias("size"))
        duplicate_groups = materialize(group_stats.filter("size > 1"))
        return lookup_join(
            labelled, duplicate_groups, ["label"], spread_by=["id"]
        ).select(
            col("id").alias(self.id_column),
            "fingerprint",
            coalesce("first", "id").alias("component_id"),
            coalesce("size", lit(1)).alias("component_size"),
            "label",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group: the first by id (nulls last), then by text.

        Documents that have no near duplicate are not shuffled.
        """
        duplicates = self.groups(docs).filter("component_size > 1")
        duplicates = materialize(duplicates.withColumnRenamed(self.id_column, "id"))
        candidates, unique_docs = split_by_bloom_filter(
            pack_rows(docs, id=col(self.id_column)), "id", duplicates
        )

        # Ids may not be unique, so look up each candidate's group by its text fingerprint.
        text = col(ROW_COLUMN)[self.text_column]
        candidates = candidates.withColumn("fingerprint", self.fingerprint(text))
        labels = materialize(
            duplicates.filter("fingerprint != label")
            .select("fingerprint", "label")
            .distinct()
        )
        labelled = lookup_join(
            candidates, labels, ["fingerprint"], skew_like=duplicates, spread_by=["id"]
        )
        labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
        deduplicated = deduplicate_by_key(
            labelled, ["label"], [asc_nulls_last("id"), text.asc()]
        )
        return unpack_rows(deduplicated).union(unpack_rows(unique_docs))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    num_shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))

    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, np.uint64, min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])

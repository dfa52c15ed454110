"""Document likelihood under a subword lattice fitted to a corpus, with a word unigram baseline.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    rint,
    when,
)

from paysieve.llm.arrays import segment_sums
from paysieve.llm.lattice import SubwordLattice
from paysieve.llm.texts import (
    CHUNK_BYTES,
    Words,
    iter_text_chunks,
    map_text_batches,
    to_struct_array,
    to_utf8,
)
from paysieve.operators.joins import lookup_join
from paysieve.workspace import materialize, materialize_and_release

_END_TOKEN = b""  # The end of a text is counted as the empty word.
_PSEUDO_COUNT = 0.5

# Absolute discount subtracted from each training word's count and reserved for subword backoff.
_DISCOUNT = 0.75

_TRAINING_PASSES = 3

# Maximum length in bytes of a common word, which bounds the size of the table sent to every task.
_MAX_COMMON_WORD_LENGTH = 32

# A lattice has several edges per byte, so it uses smaller chunks than other steps.
_LATTICE_BYTES = CHUNK_BYTES // 8

_TEXT_STATS_SCHEMA = (
    "words long, known long, gain double, weight double, rare array<binary>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A subword lattice fitted to a training corpus, together with the corpus's token counts.

    A word's probability interpolates its discounted count with its subword lattice probability.
    Its log10 weight is its lattice score plus the `bonus` contributed by the discounted count.

    The counts grow with the corpus and stay in a table. The most frequent words are also sent to
    every task, with their weights, so that hot keys are never shuffled.
    """

    lattice: SubwordLattice
    counts: DataFrame  # word, count, lattice, bonus
    common: pa.Table  # word, count, weight
    tokens: int
    distinct_tokens: int
    documents: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        lattice: SubwordLattice,
        *,
        text_column: str = "text",
        common_words: int = 1 << 18,
    ) -> LanguageModel:
        """Fit the model on all tokens in `docs`. `common_words` affects performance, not scores."""
        partial_counts = docs.select(to_utf8(text_column)).mapInArrow(
            _count_words, "word binary, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )

        # Bucket the counts into at most 504 log-scale bands, eight per power of two.
        band = floor(8 * log2("count"))
        end_count = F.sum(when(col("word") == _END_TOKEN, col("count")).otherwise(0))
        aggs = [
            count("*").alias("words"),
            F.sum("count").alias("tokens"),
            end_count.alias("ends"),
        ]
        bands = sorted(
            counts.groupBy(band.alias("band")).agg(*aggs).collect(), reverse=True
        )
        cumulative_words = np.cumsum([row.words for row in bands])
        cutoff_band = max(
            (row.band for row, n in zip(bands, cumulative_words) if n > common_words),
            default=-1,
        )

        distinct_tokens = sum(row.words for row in bands)
        documents = sum(row.ends for row in bands)
        fitted = _fit_pieces(
            lattice, counts.select("word").filter(col("word") != _END_TOKEN)
        )

        def score_words(words: list[bytes]) -> pa.Array:
            return pa.array(fitted.log10_chances(words))

        scored = counts.withColumn(
            "lattice", map_text_batches(score_words, "double", "word", _LATTICE_BYTES)
        )
        count_ratio = (col("count") - _DISCOUNT) / _compute_backoff_mass(
            distinct_tokens, documents
        )
        bonus = _log10_one_plus_power(log10(count_ratio) - col("lattice"))
        counts = materialize_and_release(scored.withColumn("bonus", bonus), counts)

        common = counts.filter(
            (band > cutoff_band) & (length("word") <= _MAX_COMMON_WORD_LENGTH)
        )
        common = common.select(
            "word", "count", (col("lattice") + col("bonus")).alias("weight")
        )
        return cls(
            fitted,
            counts,
            common.toArrow().combine_chunks(),
            tokens=sum(row.tokens for row in bands),
            distinct_tokens=distinct_tokens,
            documents=documents,
        )

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

        `score` is the text's log10 probability, marginalized over all segmentations into whole
        words and pieces. No piece spans two words, so it is a sum over words, plus the log
        probabilities of continuing before each word and of ending after the last. `base_score` is
        the log10 probability under a unigram model with add-0.5 smoothing and one unknown token.
        Only `score` includes the subword cost of unknown words, so it is the lower of the two for
        texts that contain many.

        A null or empty text is one end token. Rows with null or duplicate ids are scored separately.
        """
        compute_stats = functools.partial(
            _compute_text_stats, lattice=self.lattice, common=self.common
        )
        stats = map_text_batches(compute_stats, _TEXT_STATS_SCHEMA, text_column)
        doc_stats = docs.select(col(id_column).alias("id"), stats.alias("tally"))
        # Materialize so that the generated row ids stay stable.
        row_id = monotonically_increasing_id().alias("serial")
        doc_stats = materialize(doc_stats.select(row_id, "id", "tally.*"))

        rare_words = doc_stats.select("serial", explode("rare").alias("word"))
        gain = log10(1 + col("count") / _PSEUDO_COUNT)
        aggs = [
            count("*").alias("rare_known"),
            _deterministic_sum(gain).alias("rare_gain"),
            _deterministic_sum(col("bonus")).alias("rare_weight"),
        ]
        counts = self.counts.drop("lattice")
        known_words = lookup_join(
            rare_words, counts, ["word"], "inner", spread_by=["serial"]
        )
        rare_stats = known_words.groupBy("serial").agg(*aggs)

        def sum_with_rare(name: str) -> Column:
            return col(name) + coalesce(f"rare_{name}", lit(0))

        n_words = col("words")
        unseen_prob = _PSEUDO_COUNT / (
            self.tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)
        )
        base_score = (
            (n_words + 1) * math.log10(unseen_prob)
            + sum_with_rare("gain")
            + float(_log10_ratio_to_unseen(self.documents))
        )
        end_prob = (self.documents + _PSEUDO_COUNT) / (self.tokens + 2 * _PSEUDO_COUNT)
        backoff_mass = _compute_backoff_mass(self.distinct_tokens, self.documents)
        backoff_prob = (
            (1 - end_prob) * backoff_mass / (self.tokens - self.documents + 1)
        )
        return doc_stats.join(rare_stats, "serial", "left").select(
            col("id").alias(id_column),
            (n_words + 1).alias("n_tokens"),
            (sum_with_rare("known") + int(self.documents > 0)).alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (
                sum_with_rare("weight")
                + n_words * math.log10(backoff_prob)
                + math.log10(end_prob)
            ).alias("score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})
        for texts in iter_text_chunks(batch[0], np.arange(len(batch)), 4 * CHUNK_BYTES):
            vocabulary, ids = Words.of([text.lower() for text in texts]).distinct()
            yield pa.record_batch(
                {"word": vocabulary.cast(pa.binary()), "count": np.bincount(ids)}
            )


def _fit_pieces(prior: SubwordLattice, words: DataFrame) -> SubwordLattice:
    """Estimate piece probabilities by expectation maximization over distinct words.

    Each word counts once, because unseen words resemble rare words more than frequent ones.
    """
    fitted = prior
    for _ in range(_TRAINING_PASSES):
        partial_counts = words.mapInArrow(
            functools.partial(_compute_expected_counts, fitted),
            "piece long, uses double",
        )
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros(len(prior.branches))
        counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
        fitted = prior.reweighted(counts)
    return fitted


def _compute_expected_counts(
    lattice: SubwordLattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(lattice.branches))
    for batch in batches:
        for words in iter_text_chunks(batch[0], np.arange(len(batch)), _LATTICE_BYTES):
            counts += lattice.expected_uses(words)
    yield pa.record_batch({"piece": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _compute_backoff_mass(distinct_tokens: int, documents: int) -> float:
    """Return the count reserved for backoff: all discounts, plus one to handle an empty corpus."""
    return 1 + _DISCOUNT * (distinct_tokens - (documents > 0))


def _compute_text_stats(
    texts: list[bytes], lattice: SubwordLattice, common: pa.Table
) -> pa.Array:
    """Compute each text's partial weight and baseline gain, and list its rare words.

    The count-based contributions of rare words are left for the caller to add.
    """
    words = Words.of([text.lower() for text in texts])
    vocabulary, ids = words.distinct()
    vocabulary = vocabulary.cast(pa.binary())
    common_indices = pc.index_in(vocabulary, value_set=common["word"])
    counts = common["count"].take(common_indices).fill_null(0).to_numpy()
    weights = common["weight"].take(common_indices).to_numpy().copy()
    is_rare = counts == 0
    chunks = iter_text_chunks(vocabulary, np.flatnonzero(is_rare), _LATTICE_BYTES)
    weights[is_rare] = np.concatenate([[], *map(lattice.log10_chances, chunks)])

    rare_positions = np.flatnonzero(is_rare[ids])
    rare_bounds = rare_positions.searchsorted(words.bounds)
    return to_struct_array(
        words=np.diff(words.bounds),
        known=np.diff(words.bounds - rare_bounds),
        gain=segment_sums(_log10_ratio_to_unseen(counts)[ids], words.bounds),
        weight=segment_sums(weights[ids], words.bounds),
        rare=pa.ListArray.from_arrays(
            rare_bounds, vocabulary.take(ids[rare_positions])
        ),
    )


def _log10_ratio_to_unseen(counts: np.ndarray | int) -> np.ndarray:
    """Return the log10 ratio of a token's smoothed probability to that of an unseen token."""
    return np.log10(1 + counts / _PSEUDO_COUNT)


def _log10_one_plus_power(exponent: Column) -> Column:
    """Compute log10(1 + 10 ** exponent) without overflow."""
    return greatest(exponent, lit(0.0)) + log10(1 + F.pow(10.0, -F.abs(exponent)))


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point so equal texts score identically; sums of doubles depend on order."""
    scale = 2.0**32
    return F.sum(rint(value * scale).cast("long")) / scale

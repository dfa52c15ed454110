"""Span-level language identification for mixed-language text.

A word's candidate languages are those that use its script. Candidates are scored by character
n-grams, and Viterbi decoding switches language only when the score gain exceeds a penalty.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, desc, get, lit, struct

from paysieve.functions.draws import DEFAULT_SEED, Draws
from paysieve.llm.language_profiles import (
    NUM_FEATURES,
    UNDETERMINED,
    LanguageProfiles,
    count_features,
)
from paysieve.llm.rows import pack_rows, unpack_rows
from paysieve.llm.texts import CHUNK_BYTES, iter_text_chunks, map_text_batches, to_utf8

# Each profile takes about 0.5 MB, and all profiles are sent to every task.
_MAX_LANGUAGES = 256
_LANGUAGES_PER_FULL_CHUNK = 8

_RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


def fit_language_profiles(
    docs: DataFrame,
    *,
    lang_column: str = "lang",
    text_column: str = "text",
    docs_per_language: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> LanguageProfiles:
    """Fit a profile per language on a seeded sample of about `docs_per_language` full documents.

    Languages with fewer documents use all of them. Rows whose language is null or 'und' are
    ignored. Tasks emit only feature counts of bounded size.
    """
    labeled = docs.select(
        col(lang_column).alias("lang"), to_utf8(text_column).alias("text")
    )
    labeled = labeled.filter(col("lang") != UNDETERMINED)
    ranked_languages = labeled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(ranked_languages.take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"{lang_column} has more than {_MAX_LANGUAGES} values")

    counts = np.zeros((len(doc_counts), NUM_FEATURES), np.float32)
    if doc_counts:
        lang_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
        sample_rate = get(
            lit([docs_per_language / n for n in doc_counts.values()]), lang_id
        )
        counts_df = (
            labeled.filter(Draws("text", seed=seed).chance("language", sample_rate))
            .select(lang_id.alias("language"), "text")
            .mapInArrow(_count_by_language, "language int, feature long, count long")
            .groupBy("language", "feature")
            .sum("count")
        )
        language, feature, total = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts[language, feature] = total
    return LanguageProfiles.of(tuple(doc_counts), counts)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text_column: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns. A language switch costs `switch_penalty` nats.

    `spans` covers the text with half-open character ranges, each labeled with a language.
    `lang_pred` is the language with the most letters, with ties broken by training frequency.
    `score` is that language's fraction of the letters times its posterior probability on them.
    Letters in a script that no trained language uses lower the score.

    Null texts and texts without letters are labeled 'und' with score 0 and no spans, as are all
    texts if `profiles` has no languages. This operation does not shuffle.
    """
    if profiles.languages:
        predict = functools.partial(profiles.label, switch_penalty=switch_penalty)
        chunk_bytes = CHUNK_BYTES // math.ceil(
            len(profiles.languages) / _LANGUAGES_PER_FULL_CHUNK
        )
        prediction = map_text_batches(predict, _RESULT_SCHEMA, text_column, chunk_bytes)
    else:
        prediction = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    output_columns = {
        name: col("found")[name] for name in ("lang_pred", "score", "spans")
    }
    return unpack_rows(pack_rows(docs, found=prediction), output_columns)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            chunks = iter_text_chunks(
                batch["text"], np.flatnonzero(languages == language)
            )
            counts = sum(map(count_features, chunks))
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(features), language),
                    "feature": features,
                    "count": counts[features],
                }
            )

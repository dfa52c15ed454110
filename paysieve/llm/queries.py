"""Corpus queries over a directory containing `documents`, `labels` and `embeddings` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size, xxhash64

from paysieve.llm import packing, settings
from paysieve.llm.exact_dedup import mark_exact_duplicates
from paysieve.llm.language_id import identify_languages, fit_language_profiles
from paysieve.llm.line_dedup import remove_boilerplate
from paysieve.llm.lm_scoring import LanguageModel
from paysieve.llm.mixing import mix_sources
from paysieve.llm.neighbours import MultiIndex
from paysieve.llm.quality import QualityClassifier
from paysieve.llm.texts import to_utf8
from paysieve.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a quarter of the labels out of training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(2, of=4)
    scored = QualityClassifier.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (
        (col("score") >= settings.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    num_passages = size("attention").alias("n_passages")
    return scored.select("doc_id", held_out, "score", predicted, num_passages)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 2."""
    groups = settings.NEAR_DUPLICATES.groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "component_size")


def source_mix(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the production data mix, with one row per selected document and epoch."""
    token_counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        settings.get_source_domain("source").alias("domain"),
        "lang",
        "source",
        xxhash64("text").alias("content"),
        settings.load_tokenizer(tokenizer_dir).count("text").alias("n_tokens"),
    )
    mix = mix_sources(
        materialize(token_counts),
        settings.MIX_CONFIG,
        col("n_tokens"),
        key=("doc_id", "content"),
    )
    return mix.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "tokens_taken"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        keep="largest",
    )
    digest = sha2(to_utf8("text"), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten approximate nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = MultiIndex.build(vectors)
    cells = index.cells_for_recall(settings.NUM_NEIGHBOURS, settings.TARGET_RECALL)
    neighbours = index.search(
        vectors.filter(col("vec_id") % 100 == 0), settings.NUM_NEIGHBOURS, cells
    )
    return neighbours.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and language spans, holding a fifth out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into sequences, each with its token ids, length bucket, batch and slot."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = settings.load_tokenizer(tokenizer_dir)
    sequences = packing.split_tokens(docs, tokenizer, settings.SEQUENCE_TOKENS)
    return packing.assign_batches(
        sequences, settings.BATCH_TOKENS, settings.LENGTH_BUCKETS
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute every document's log10 probability, holding a fifth out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    scored = LanguageModel.fit(
        docs.filter(~held_out), settings.lattice(tokenizer_dir)
    ).score(docs)
    return scored.select("doc_id", held_out, *scored.columns[1:])


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from every document."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_boilerplate(docs, settings.BOILERPLATE_MIN_SITES)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Return `held_out`: whether the id string's CRC-32 modulo `of` is `fold`; false for null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")

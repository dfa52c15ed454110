"""A quality classifier that learns attention weights over passages from document-level labels."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length

from paysieve.functions.draws import DEFAULT_SEED, Draws
from paysieve.llm import attention
from paysieve.llm.arrays import sizes_to_bounds
from paysieve.llm.passages import NUM_FEATURES, extract_passage_features
from paysieve.llm.rows import pack_rows, unpack_rows
from paysieve.llm.texts import map_text_batches, to_struct_array
from paysieve.workspace import materialize, temporary_tables

_PASSAGE_BYTES = 512
_SCORE_SCHEMA = "score double, weights array<float>"


@dataclass(frozen=True)
class QualityClassifier:
    """Multiple-instance classifier that scores a document as a bag of passages, using text only."""

    network: attention.GatedAttention

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_documents: int = 10_000,
        max_passages: int = 80_000,
        seed: int = DEFAULT_SEED,
    ) -> QualityClassifier:
        """Train on a seeded sample of the documents with 0/1 labels.

        The sample is capped at `max_documents` whole documents and `max_passages` passages, at half
        a kilobyte each. Null ids and labels are ignored. For duplicate ids, the labels are averaged
        and only one text is used. Without training data, every score is 0.5.
        """
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        doc_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        doc_labels = doc_labels.dropna().groupBy("id").agg(avg("label").alias("label"))
        sample = doc_labels.join(texts.select("id").distinct(), "id")
        sample = sample.withColumn("draw", Draws("id", seed=seed).bits("quality"))
        with temporary_tables(docs.sparkSession):
            sample = materialize(sample.orderBy("draw", "id").limit(max_documents))
            bags = _collect_bags(texts.join(broadcast(sample), "id"), max_passages)

        instances = np.frombuffer(b"".join(bags["features"].to_pylist()), np.float16)
        bounds = sizes_to_bounds(bags["passages"].to_numpy())
        targets = bags["label"].to_numpy().astype(np.float32)
        return cls(
            attention.train(
                instances.reshape(-1, NUM_FEATURES), bounds, targets, seed=seed
            )
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1, and `attention`, the passage weights in order.

        Texts are split into equal-sized passages of at most 512 bytes, all of which are used. A
        null or empty text is a bag of one empty passage. Requires no shuffle.
        """
        network = self.network

        def score_batch(texts: list[bytes]) -> pa.Array:
            features, bounds = extract_passage_features(texts, _PASSAGE_BYTES)
            output = network.forward(features.astype(np.float64), bounds)
            weights = pa.ListArray.from_arrays(
                bounds, output.attention.astype(np.float32)
            )
            # Round because a matrix product's last digits depend on the other texts in the chunk.
            return to_struct_array(score=output.scores.round(10), weights=weights)

        scored = pack_rows(
            docs, rating=map_text_batches(score_batch, _SCORE_SCHEMA, text_column)
        )
        return unpack_rows(
            scored, {"score": col("rating.score"), "attention": col("rating.weights")}
        )


def _collect_bags(sample: DataFrame, max_passages: int) -> pa.Table:
    """Collect one bag per `draw`, in order, skipping any that would exceed the passage budget."""
    encoded = sample.select(
        "draw",
        "label",
        map_text_batches(_encode_bags, "binary", "text").alias("features"),
    )
    num_passages = (octet_length("features") / (2 * NUM_FEATURES)).cast("int")
    bags = encoded.groupBy("draw", "label").agg(F.min("features").alias("features"))
    bags = materialize(bags.withColumn("passages", num_passages))

    remaining_budget, skipped_keys = max_passages, []
    for sample_key, size in sorted(bags.select("draw", "passages").collect()):
        if size <= remaining_budget:
            remaining_budget -= size
        else:
            skipped_keys.append(sample_key)
    skipped_table = pa.table({"draw": pa.array(skipped_keys, pa.int64())})
    skipped_df = sample.sparkSession.createDataFrame(skipped_table)
    selected_bags = bags.join(broadcast(skipped_df), "draw", "left_anti").toArrow()
    return selected_bags.take(pc.sort_indices(selected_bags["draw"]))


def _encode_bags(texts: list[bytes]) -> pa.Array:
    features, bounds = extract_passage_features(texts, _PASSAGE_BYTES)
    features_fp16 = features.astype(np.float16)
    return pa.array(
        [
            features_fp16[start:end].tobytes()
            for start, end in itertools.pairwise(bounds)
        ]
    )

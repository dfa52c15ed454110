"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from paysieve.llm import attention, queries
from paysieve.llm.passages import NUM_FEATURES, extract_passage_features
from paysieve.llm.quality import QualityClassifier
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic low-quality passage.
SPAM = " BUY!! NOW$$ ###" * 30 + " "


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = attention.GatedAttention.random(5, 6, rng)
    network = attention.GatedAttention(
        *(weights.astype(float) for weights in initial_network)
    )
    instances = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])

    def compute_loss():
        scores = network.forward(instances, bounds).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weights, gradient in zip(network, network.gradients(instances, bounds, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [
        b"",
        corpus.generate_text(1, 300).encode(),
        b" a a a a\n",
        "é".encode() * 700,
        b"\xff",
    ]
    features, bounds = extract_passage_features(texts, 512)
    assert (
        features.shape[1] == NUM_FEATURES
        and 0 <= features.min()
        and features.max() <= 1
    )
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert end - start == len(text) // 512 + 1
        assert np.array_equal(
            extract_passage_features([text], 512)[0], features[start:end]
        )


def test_attention_identifies_spam_passage_in_long_text(spark):
    prefixes = (
        corpus.generate_text(i, 20 * (i % 19)) + SPAM * (i % 2) for i in range(200)
    )
    texts = [
        prefix + corpus.generate_text(-i, 300) for i, prefix in enumerate(prefixes)
    ]
    labels = corpus.table(spark, [(i, 1 - i % 2) for i in range(200)], LABEL_SCHEMA)
    classifier = QualityClassifier.fit(corpus.make_documents(spark, texts), labels)

    unseen_text = corpus.generate_text(999, 1_000)
    scored = classifier.score(
        corpus.make_documents(spark, [unseen_text, unseen_text + SPAM])
    )
    clean_row, spam_row = sorted(scored.collect())
    assert clean_row.score > 0.9 and spam_row.score < 0.1
    assert len(spam_row.attention) > 10 and sum(spam_row.attention) == pytest.approx(
        1, abs=1e-5
    )
    assert spam_row.attention[-1] > 0.5


def test_held_out_accuracy(spark, large_data_dir):
    scores = queries.quality_scores(spark, large_data_dir).collect()
    labels = corpus.read_column_by_doc_id(spark, large_data_dir, "labels", "quality")
    assert len(scores) == queries.read_table(spark, large_data_dir, "documents").count()
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.95


def test_handles_edge_case_rows_and_labels_within_passage_limit(
    spark, odd_docs, monkeypatch
):
    captured_args = []
    original_train = attention.train

    def train_spy(*args, seed):
        captured_args.extend(args)
        return original_train(*args, seed=seed)

    monkeypatch.setattr(attention, "train", train_spy)
    labels = [
        (0, 1),
        (0, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (20, 0),
        (21, 0),
        (23, 1),
        (99, 1),
    ]
    labels = corpus.table(spark, labels, LABEL_SCHEMA)
    classifier = QualityClassifier.fit(odd_docs, labels, max_passages=50)
    assert len(captured_args[0]) <= 50 and sorted(captured_args[2]) == [0, 0, 0.5, 1]

    scored = classifier.score(odd_docs.withColumn("score", lit("stale"))).collect()
    corpus.assert_conflicting_columns_preserved(scored)
    assert len(scored) == len(corpus.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    score_by_text = {row.text or "": row.score for row in scored}
    assert all(row.score == score_by_text[row.text or ""] for row in scored)


def test_score_defaults_to_one_half_without_labels(spark, no_docs):
    classifier = QualityClassifier.fit(no_docs, corpus.table(spark, [], LABEL_SCHEMA))
    assert classifier.score(no_docs).collect() == []
    assert (
        classifier.score(corpus.make_documents(spark, ["any text"])).first().score
        == 0.5
    )

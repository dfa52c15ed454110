"""Test that bucket boundaries minimize padding and that batches decode to the original texts."""

import bisect
import itertools
from collections import Counter, defaultdict

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paysieve.llm import packing, queries, settings
from paysieve.llm.tokens import SPLIT_PATTERN, Tokenizer
from tests.comparison import rows
from tests.llm import corpus


def count_padding_tokens(histogram, boundaries):
    padded_lengths = {
        size: boundaries[bisect.bisect_left(boundaries, size)] for size in histogram
    }
    return sum(
        count * (padded_lengths[size] - size) for size, count in histogram.items()
    )


def assert_well_formed(sequences, batch_tokens, num_buckets):
    histogram = Counter(max(row.n_tokens or 0, 1) for row in sequences)
    boundaries = packing.find_optimal_boundaries(histogram, num_buckets)
    batches = defaultdict(list)
    for row in sequences:
        assert row.bucket == bisect.bisect_left(boundaries, row.n_tokens or 0)
        assert row.padded_length == boundaries[row.bucket]
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))

    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        (length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * length <= batch_tokens
        partial_batch_counts[length] += (len(batch_rows) + 1) * length <= batch_tokens
    assert max(partial_batch_counts.values()) <= 1


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = (
        candidate
        for n in range(num_buckets)
        for candidate in itertools.combinations(shorter, n)
    )
    optimal = packing.find_optimal_boundaries(histogram, num_buckets)
    assert len(optimal) <= num_buckets
    assert count_padding_tokens(histogram, optimal) == min(
        count_padding_tokens(histogram, [*c, longest]) for c in candidates
    )


def test_training_batches_preserve_all_tokens(spark, data_dir):
    sequences = queries.training_batches(spark, data_dir).collect()
    assert_well_formed(sequences, settings.BATCH_TOKENS, settings.LENGTH_BUCKETS)
    token_counts = Counter()
    encode = settings.load_tokenizer().encoding.encode_ordinary
    for row in sequences:
        token_counts[row.doc_id] += row.n_tokens
    docs = queries.read_table(spark, data_dir, "documents").collect()
    assert token_counts == {row.doc_id: len(encode(row.text)) + 1 for row in docs}
    assert sum(row.padded_length for row in sequences) < 1.08 * token_counts.total()

    tokens_by_doc = defaultdict(list)
    tokenizer = settings.load_tokenizer()
    for row in sorted(sequences, key=lambda row: row.first_token):
        tokens_by_doc[row.doc_id] += tokenizer.from_bytes(row.token_ids)
    assert tokens_by_doc == {
        row.doc_id: [*encode(row.text), tokenizer.end_of_text] for row in docs
    }


def test_repeated_epoch_is_shuffled_across_batches_regardless_of_partitioning(spark):
    epoch = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS first_token", "8 AS n_tokens"
    )
    two_epochs = epoch.union(epoch)
    batched = packing.assign_batches(two_epochs, 80, 1)
    assert batched.select("doc_id", "batch_id").distinct().count() > 980
    assert rows(packing.assign_batches(two_epochs.repartition(3), 80, 1)) == rows(
        batched
    )


def test_splits_multi_million_token_document_without_loss(spark):
    tokenizer = settings.load_tokenizer()
    sequences = packing.split_tokens(
        corpus.make_documents(spark, [" a b c" * 10**6]), tokenizer, 64
    )
    actual = b"".join(row.token_ids for row in sorted(sequences.collect()))
    expected = [
        *tokenizer.encoding.encode_ordinary(" a b c") * 10**6,
        tokenizer.end_of_text,
    ]
    assert actual == tokenizer.to_bytes(expected)


def test_token_ids_above_uint16_range_use_four_bytes(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 70_000}
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    tokenizer = Tokenizer(tiktoken.Encoding("wide", **encoding_kwargs))
    sequences = rows(
        packing.split_tokens(corpus.make_documents(spark, ["abc", None]), tokenizer, 2)
    )
    assert [tokenizer.from_bytes(row[-1]) for row in sequences] == [
        [70_000, 99],
        *[[70_001]] * 2,
    ]


def test_collated_batches_decode_to_original_texts(spark, as_if_large):
    texts = [
        None,
        "",
        "<|endoftext|> 😀",
        *(corpus.generate_text(i, 7 * i, "de") for i in range(30)),
    ]
    tokenizer = settings.load_tokenizer()
    docs = corpus.make_documents(spark, texts).coalesce(2)
    sequences = packing.split_tokens(docs, tokenizer, 64)
    batched = packing.assign_batches(sequences, 256, 3)
    batches = {
        row.batch_id: row
        for row in packing.collate(batched, tokenizer, 65_535).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in batched.orderBy("doc_id", "first_token").collect():
        batch = batches[row.batch_id]
        padded = tokenizer.from_bytes(batch.input_ids[row.slot])
        length = batch.lengths[row.slot]
        assert padded[length:] == [65_535] * (batch.padded_length - length)
        tokens_by_doc[row.doc_id] += padded[:length]
    assert {ids.pop() for ids in tokens_by_doc.values()} == {tokenizer.end_of_text}
    assert [tokenizer.encoding.decode(ids) for ids in tokens_by_doc.values()] == [
        t or "" for t in texts
    ]


def test_counts_all_tokens_in_very_long_texts(spark):
    tokenizer = settings.load_tokenizer()
    text = corpus.generate_text(1, 90_000).replace("ly ", "ly \n  ")
    docs = corpus.make_documents(spark, [text, " " * 1_500_000 + "x"])
    (_, text_count), (_, whitespace_count) = rows(
        docs.select("doc_id", tokenizer.count("text"))
    )
    assert (text_count, whitespace_count) == (
        len(tokenizer.encoding.encode_ordinary(text)) + 1,
        1_500_002,
    )


def test_assigns_batch_slot_to_every_edge_case_row(odd_docs):
    sequences = packing.split_lengths(odd_docs, col("n_chars"), 1_000).collect()
    assert sum(row.n_tokens for row in sequences) == sum(
        row[4] or 0 for row in corpus.make_edge_case_rows()
    )

    unsplit = odd_docs.withColumn("n_tokens", col("n_chars"))
    batched = packing.assign_batches(unsplit, 600_000, 4, key=("doc_id",)).collect()
    corpus.assert_conflicting_columns_preserved(batched)
    assert len(batched) == len(corpus.make_edge_case_rows())
    assert_well_formed(batched, 600_000, 4)
    with pytest.raises(ValueError, match="longer than a batch"):
        packing.assign_batches(unsplit, 1_000, 4, key=("doc_id",))


def test_handles_empty_input(no_docs):
    sequences = packing.split_lengths(no_docs, col("n_chars"), 8)
    assert packing.assign_batches(sequences, 64, 4).collect() == []

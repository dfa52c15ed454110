"""Test SimHash near-duplicate clustering against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from paysieve.llm import queries
from paysieve.llm.byte_index import find_similar_pairs
from paysieve.llm.simhash import SimHash
from paysieve.operators.graph import connected_components
from tests.llm import corpus
from tests.llm.corpus import split_words


def compute_reference_fingerprint(text):
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_edges(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return {frozenset(pair) for pair in values[pair_indices].tolist()}


def compute_reference_clusters(docs):
    """Return (doc_id, hex fingerprint, minimum doc_id in the connected component) rows."""
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text, *_ in docs
    ]
    clusters = {value: {value} for _, value in fingerprints}
    for src, dst in compute_reference_edges(clusters, 2):
        merged = clusters[src] | clusters[dst]
        clusters.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(members):
        return min(
            (i for i, value in fingerprints if value in members and i is not None),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(clusters[value]))
        for doc_id, value in fingerprints
    ]


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    expected = compute_reference_clusters(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_shingle_hash_matches_spark_xxhash64(spark):
    docs = corpus.make_documents(spark, ["Éa  B\tc"])
    (row,) = docs.select(
        SimHash().fingerprint("text"), xxhash64(lit("Éa b c"))
    ).collect()
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 64), (1, 4), (2, 4), (2, 5_000), (3, 16)]
)
def test_finds_all_similar_pairs_with_skewed_fingerprints(
    spark, configure, distance, crowded
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [2**64 - 1] * 30 + [0] * 5
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre, _ in itertools.product(centres, range(15))
    ]
    signed_rows = [
        (value,) for value in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    edges = find_similar_pairs(
        corpus.table(spark, signed_rows, "fingerprint long"), distance, crowded
    )
    actual = {frozenset(value % 2**64 for value in edge) for edge in edges.collect()}
    assert actual == compute_reference_edges(fingerprints, distance)


def test_star_graphs_connect_dense_clusters_with_fewer_edges(spark):
    varying_bits = [0, 1, 2, 3, 8, 9, 10, 11, 12, 40]
    offsets = [
        sum(bits)
        for bits in itertools.product(*((0, 1 << bit) for bit in varying_bits))
    ]
    fingerprints = [(centre + offset,) for centre in (0, 7 << 50) for offset in offsets]
    star_edges = find_similar_pairs(
        corpus.table(spark, fingerprints, "fingerprint long"), 2, as_stars=True
    )
    assert (
        star_edges.count()
        < len(compute_reference_edges((value for (value,) in fingerprints), 2)) / 3
    )
    component_sizes = connected_components(star_edges).groupBy("component").count()
    assert sorted(component_sizes.collect()) == [(0, 1024), (7 << 50, 1024)]


def test_edge_case_clusters_match_reference(odd_docs, as_if_large):
    groups = SimHash().groups(odd_docs).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in groups
    ]
    assert sorted(actual, key=str) == sorted(
        compute_reference_clusters(corpus.make_edge_case_rows()), key=str
    )


def test_deduplicate_keeps_one_row_per_cluster(spark, odd_docs):
    near_duplicate = [
        (30, corpus.generate_text(53, 70_000) + " one more line", "en", "src2", None)
    ]
    near_duplicate = corpus.with_conflicting_columns(
        corpus.table(spark, near_duplicate, corpus.DOCUMENT_SCHEMA)
    )
    deduplicated_df = SimHash().deduplicate(odd_docs.union(near_duplicate))
    assert deduplicated_df.columns == odd_docs.columns
    corpus.assert_conflicting_columns_preserved(actual := deduplicated_df.collect())
    expected = [*range(12), 1, None, None, 20, 23, 24, 26]
    assert sorted((row.doc_id for row in actual), key=str) == sorted(expected, key=str)


def test_handles_empty_input(no_docs):
    assert SimHash().deduplicate(no_docs).collect() == []

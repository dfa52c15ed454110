"""Test hierarchical quotas against hand-computed values and seeded sampling against a reference."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, coalesce, col, expr, lit

from paysieve.llm import queries, settings
from paysieve.llm.mixing import MixConfig, mix_sources
from tests.comparison import assert_rows_equal, rows
from tests.llm import corpus

WEIGHTS = {"domain": {"web": 3, "books": 1}, "lang": {}, "source": {}}
A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "c")
D = ("books", "en", "d")


@pytest.mark.parametrize(
    ("supply", "quotas"),
    [
        pytest.param([999, 999, 999, 999], [150, 150, 300, 200], id="no shortage"),
        pytest.param([50, 999, 999, 999], [50, 250, 300, 200], id="a sibling steps in"),
        pytest.param(
            [50, 100, 999, 999], [50, 100, 450, 200], id="then the other language"
        ),
        pytest.param(
            [50, 100, 200, 999], [50, 100, 200, 450], id="then the other domain"
        ),
        pytest.param([50, 100, 200, 10], [50, 100, 200, 10], id="all run short"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(supply, quotas):
    leaves = (A, B, C, D)
    assert (
        list(MixConfig(WEIGHTS, tokens=800).quotas(dict(zip(leaves, supply))).values())
        == quotas
    )


def test_max_epochs_raises_capacity_and_zero_weight_excludes_path():
    config = MixConfig(
        {**WEIGHTS, "lang": {("web", "de"): 0}}, tokens=800, max_epochs=2.5
    )
    assert config.quotas({A: 20, B: 100, C: 999, D: 999}) == {
        A: 50,
        B: 250,
        C: 0,
        D: 500,
    }
    with pytest.raises(ValueError):
        MixConfig({"source": {"a": -1}})


@given(
    st.dictionaries(
        st.tuples(*[st.sampled_from(["web", "books", None])] * 3), st.integers(0, 500)
    ),
    st.integers(0, 5_000),
)
def test_quotas_allocate_full_budget_up_to_capacity(supply, budget):
    quotas = MixConfig(WEIGHTS, tokens=budget, max_epochs=2, default_weight=0.7).quotas(
        supply
    )
    assert all(0 <= quotas[leaf] <= 2 * tokens for leaf, tokens in supply.items())
    assert sum(quotas.values()) == min(budget, 2 * sum(supply.values()))


def test_each_leaf_fills_quota_in_seeded_epoch_order(spark, as_if_large):
    rng = random.Random(5)
    input_rows = [
        (i, rng.choices("abc", [20, 4, 1])[0], rng.randint(1, 90)) for i in range(600)
    ]
    docs = corpus.table(spark, input_rows, "doc_id long, source string, size long")
    config = MixConfig({"source": {"a": 2}}, share=0.7, max_epochs=3.5, seed=9)
    supply = Counter()
    for _, source, size in input_rows:
        supply[(source,)] += size

    sort_keys = [expr(f"xxhash64(9, {epoch}L, xxhash64(doc_id))") for epoch in range(4)]
    keyed_rows = docs.withColumn("draws", array(*sort_keys)).collect()
    remaining_quotas = config.quotas(supply)
    expected = []
    for epoch in range(4):
        for doc_id, source, size, _ in sorted(
            keyed_rows, key=lambda row: row.draws[epoch]
        ):
            if tokens_taken := min(size, remaining_quotas[(source,)]):
                expected.append((doc_id, epoch, tokens_taken))
                remaining_quotas[(source,)] -= tokens_taken

    def collect_sample(df, config):
        mix = mix_sources(df, config, col("size"), key=("doc_id",))
        return rows(mix.select("doc_id", "epoch", "tokens_taken"))

    assert {epoch for _, epoch, _ in expected} == {0, 1, 2, 3}
    assert_rows_equal(collect_sample(docs.repartition(5), config), expected)
    assert set(collect_sample(docs, replace(config, seed=10))) != set(expected)


def test_source_mix_matches_budget_and_domain_weights(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    total_tokens = sum(
        row[0] for row in docs.select(settings.load_tokenizer().count("text")).collect()
    )
    mix = queries.source_mix(spark, data_dir)
    tokens_by_domain = dict(mix.groupBy("domain").sum("tokens_taken").collect())
    assert sum(tokens_by_domain.values()) == int(0.8 * total_tokens)
    shares = {
        domain: tokens / sum(tokens_by_domain.values())
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(settings.MIX_CONFIG.weights["domain"], abs=1e-4)


def test_edge_case_rows_are_sampled_once_per_full_epoch(odd_docs):
    config = MixConfig({"lang": {}, "source": {}}, share=2, max_epochs=2)
    mix = mix_sources(odd_docs, config, coalesce("n_chars", lit(0)) + 1).collect()
    corpus.assert_conflicting_columns_preserved(mix)
    expected = [
        (*row, epoch) for row in corpus.make_edge_case_rows() for epoch in (0, 1)
    ]
    assert_rows_equal([(*row[:5], row.epoch) for row in mix], expected)


def test_duplicate_rows_split_remaining_quota_evenly(spark):
    input_rows = [(1, "x", "a", 10)] * 4 + [(2, "y", "b", None), (3, "z", "b", -5)]
    docs = corpus.table(
        spark, input_rows, "doc_id long, text string, source string, size long"
    )
    mix = mix_sources(docs, MixConfig({"source": {}}, tokens=12), col("size"))
    assert rows(mix.select("doc_id", "tokens_taken")) == [(1, 3)] * 4


def test_handles_empty_input(no_docs):
    assert (
        mix_sources(no_docs, MixConfig({"source": {}}), col("n_chars")).collect() == []
    )

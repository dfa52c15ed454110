"""Tests for exact deduplication: SQL parity, forced hash collisions and edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, when

from paysieve.llm import queries
from paysieve.llm.exact_dedup import mark_exact_duplicates
from paysieve.llm.rows import split_by_bloom_filter
from paysieve.plain_sql import get_query_sql
from tests.comparison import assert_matches_sql, rows
from tests.llm import corpus

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    result = queries.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, get_query_sql(queries.exact_duplicate_groups), data_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    docs = corpus.make_documents(spark, ["ab", "cd", "ab", "AB", "ab ", "cd"])
    marked_df = mark_exact_duplicates(docs, content_hash=length)
    assert rows(marked_df.select(*RESULT_COLUMNS)) == [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 1, 2, False),
    ]


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_text_on_edge_cases(odd_docs, keep, pick):
    marked_rows = mark_exact_duplicates(
        odd_docs.withColumn("kept", lit("stale")), keep
    ).collect()
    corpus.assert_conflicting_columns_preserved(marked_rows)
    group_sizes = Counter(row[1] or "" for row in corpus.make_edge_case_rows())
    assert Counter(row.text or "" for row in marked_rows) == group_sizes
    assert sorted(row.text or "" for row in marked_rows if row.kept) == sorted(
        group_sizes
    )
    for row in marked_rows:
        doc_ids = [
            i
            for i, text, *_ in corpus.make_edge_case_rows()
            if (text or "") == (row.text or "")
        ]
        assert row.keep_id == pick((i for i in doc_ids if i is not None), default=None)
        assert row.group_size == len(doc_ids) and (
            not row.kept or row.doc_id == row.keep_id
        )


def test_handles_skewed_duplicate_group(spark, as_if_large):
    text = when(col("id") % 3 == 1, "copy").otherwise(col("id").cast("string"))
    marked_df = mark_exact_duplicates(
        spark.range(9_000).withColumn("text", text), id_column="id"
    )
    assert rows(marked_df.groupBy("group_size", "kept").count()) == [
        (1, True, 6_000),
        (3_000, False, 2_999),
        (3_000, True, 1),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert mark_exact_duplicates(no_docs).select(*RESULT_COLUMNS).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000), "id", spark.range(0, 50_000, 25)
    )
    assert unmatched_df.filter("id % 25 = 0").count() == 0
    assert 2_000 <= candidate_df.count() == 50_000 - unmatched_df.count() < 3_000

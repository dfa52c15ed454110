"""Tests for cross-site boilerplate removal: SQL parity, fixed examples and exact-count fallback."""

from pyspark.sql.functions import col, explode, lit, sequence

from paysieve.llm import queries
from paysieve.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from paysieve.plain_sql import get_query_sql
from tests.comparison import assert_matches_sql, assert_rows_equal, rows
from tests.llm import corpus


def test_query_matches_sql(spark, data_dir):
    result = queries.without_boilerplate(spark, data_dir)
    assert_matches_sql(result, get_query_sql(queries.without_boilerplate), data_dir)
    assert 0 < result.filter("n_removed > 0").count() < result.count()


def test_removes_only_lines_meeting_distinct_site_threshold(spark, as_if_large):
    pages = [
        ("a", "menu\nown a\n\nfooter a\nmenu", "own a\n\nfooter a", 5, 2),
        ("a", "footer a\nfooter a\npair", "footer a\nfooter a\npair", 3, 0),
        ("a", "footer a\nfooter a\npair", "footer a\nfooter a\npair", 3, 0),
        ("b", "pair\n\n\tmenu \r\nMenu\n", "pair\n\nMenu\n", 5, 1),
        ("c", "\nmenu", "", 2, 1),
        ("c", "menu", "", 1, 1),
        (None, "pair\nmenu", "pair", 2, 1),
        ("d", "", "", 1, 0),
        ("d", None, None, 0, 0),
    ]
    docs = corpus.table(
        spark, [page[:2] for page in pages], "source string, text string"
    )
    assert_rows_equal(
        rows(remove_boilerplate(docs, 3)),
        [(site, *expected) for site, _, *expected in pages],
    )


def test_falls_back_to_exact_counts_when_sketches_are_inconclusive(spark):
    lines = spark.range(1, 901).toDF("line")
    occurrences = lines.select("line", explode(sequence(lit(1), "line")).alias("site"))
    occurrences = occurrences.withColumn("site", col("site") * 1_000 + col("line"))
    boilerplate_rows = find_boilerplate_lines(
        occurrences.union(occurrences), 400, sketch_bits=7
    ).collect()
    assert sorted(row.line for row in boilerplate_rows) == list(range(400, 901))
    assert all(row.sites == row.line for row in boilerplate_rows if row.exact)
    assert any(row.sites != row.line for row in boilerplate_rows if not row.exact)


def test_preserves_all_edge_case_rows(odd_docs):
    cleaned_rows = remove_boilerplate(odd_docs, 2).collect()
    corpus.assert_conflicting_columns_preserved(cleaned_rows)
    expected = [
        (i, "" if i in (2, 25) else text)
        for i, text, *_ in corpus.make_edge_case_rows()
    ]
    assert_rows_equal([row[:2] for row in cleaned_rows], expected)


def test_handles_document_with_many_lines(spark):
    pages = [("a", "menu\nkeep\n" * 100_000), ("b", "menu")]
    cleaned_df = remove_boilerplate(
        corpus.table(spark, pages, "source string, text string"), 2
    )
    assert rows(cleaned_df) == [
        ("a", "keep\n" * 100_000, 200_001, 100_000),
        ("b", "", 1, 1),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_boilerplate(no_docs, 2).collect() == []

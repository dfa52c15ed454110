"""Test the corpus pipeline stage by stage on edge-case rows, and end to end."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from paysieve.workspace import materialize
from tests.llm import corpus


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def test_stages_filter_edge_case_rows_and_preserve_columns(spark, odd_docs):
    extra_rows = [
        (30, corpus.generate_text(53, 70_000) + " then", "en", "src2"),
        (31, "1 2 3", "en", "src2"),
    ]
    docs = odd_docs.union(
        corpus.with_conflicting_columns(
            corpus.table(spark, extra_rows, corpus.DOCUMENT_SCHEMA)
        )
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("score", "kept", "epoch", "n_tokens")}
    )
    *filter_outputs, sequences = stage_results(spark, docs).values()

    input_rows = docs.collect()
    dropped = []
    for output_rows in filter_outputs:
        assert output_rows[0].__fields__ == docs.columns and set(output_rows) <= set(
            input_rows
        )
        dropped.append(
            Counter(row.doc_id for row in input_rows)
            - Counter(row.doc_id for row in output_rows)
        )
        input_rows = output_rows
    assert dropped[:3] == [
        Counter([20, 21, 22, None, 31]),
        Counter([0, 25]),
        Counter([30]),
    ]
    first_sequence_counts = Counter(
        row.doc_id for row in sequences if row.first_token == 0
    )
    assert first_sequence_counts == Counter(row.doc_id for row in filter_outputs[-1])


def test_handles_empty_input(spark, no_docs):
    assert not any(stage_results(spark, no_docs).values())


def test_pipeline_packs_most_documents_without_duplicates(spark, data_dir):
    texts = corpus.read_column_by_doc_id(spark, data_dir, "documents", "text")
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert (
        len(texts) / 2
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )

"""Tests for the corpus pipeline, using synthetic documents with one case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clipwise.llm.reports import read_codec
from clipwise.operators.tables import quoted
from clipwise.sources.tables import table_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
    table,
    words,
)

BENCHMARK_ITEM = generate_text(50, 20)
CLEAN_DOCS = {
    2: generate_text(1, 200),
    4: generate_text(2, 200),
    7: generate_text(3, 200),
    8: " ".join(BENCHMARK_ITEM.split()[:8]),
}
DIRTY_DOCS = {
    0: "You worthless, stupid idiot",
    1: f"{CLEAN_DOCS[2]} you pathetic moron, you stupid loser",
    3: CLEAN_DOCS[2].replace(" ", "\n "),
    5: replace_random_words(words(2, 200), 0, 2),
    6: f"{generate_text(4, 300)} {BENCHMARK_ITEM} {generate_text(5, 300)}",
}
# Duplicates each stage drops from the edge-case rows. The Jaccard join skips texts without words.
EXPECTED_DROPS = {"exact_dedup": 5, "jaccard_join": 3}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [text for _, text in sorted((CLEAN_DOCS | DIRTY_DOCS).items())]
    tables = {
        "documents": documents(spark, texts).withColumn("source", F.lit("test")),
        "labels": table(spark, [(0, 1), (2, 0), (4, None)], "doc_id long, toxic int"),
        "benchmark": table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(corpus_dir, name))
    return corpus_dir


def test_only_clean_documents_are_encoded(spark, data_dir):
    codec = read_codec()
    expected = [(doc_id, codec.encode(text)) for doc_id, text in CLEAN_DOCS.items()]
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids")
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, data_dir, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, data_dir)
    if stage is corpus_pipeline.encode:
        assert len(result.toArrow()) == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == odd_docs.dtypes
        expected = [("mine",) * len(CONFLICTING_COLUMNS)] * (
            len(EDGE_CASE_ROWS) - EXPECTED_DROPS.get(name, 0)
        )
        assert (
            collect_sorted_rows(result, *map(quoted, CONFLICTING_COLUMNS)) == expected
        )
    assert stage(spark, no_docs, data_dir).collect() == []

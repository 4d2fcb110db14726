"""Test the pipeline stages individually and end to end, using a corpus with injected defects."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_tuples

CLEAN = range(200)
JUNK = range(200, 260)
COPIES = range(260, 270)
LEAKS = range(270, 275)


def write_corpus(spark, output_dir, documents=(), labels=(), benchmark=()):
    documents = make_df(spark, "text string, doc_id bigint, source string", documents)
    with_conflicting_columns(documents).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", benchmark)
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(20)
    benchmark_item = random_text(rng, 30)
    texts = [random_text(rng, 150) for _ in CLEAN]
    # Synthetic low-quality documents.
    texts += [random_text(rng, 150).replace(" ", "$$$ ") for _ in JUNK]
    texts += [replace_random_words(rng, texts[n % 5], n % 2) for n in COPIES]
    texts += [
        f"{random_text(rng, 120)} {replace_random_words(rng, benchmark_item, 2)}"
        for _ in LEAKS
    ]
    rows = [(text, n, "web" if n % 4 else None) for n, text in enumerate(texts)]
    labels = [(n, int(n in CLEAN)) for n in range(0, 260, 2)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("planted"), rows, labels, [(0, benchmark_item)]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_subset_of_edge_case_input(spark, planted_dir, name, stage):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(21), 80_000)]
    rows = [(text, n, None) for n, text in enumerate(texts)] * 2 + [(None, None, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, "text string, doc_id bigint, source string", rows)
    )
    result = sorted_tuples(
        stage(spark, docs_df, planted_dir), "text", "doc_id", "source"
    )
    assert result and set(result) <= set(rows)
    if name != "source_mixing":
        assert len(result) == (len(texts) if name == "near_duplicates" else len(rows))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path)).count() == 0
    )

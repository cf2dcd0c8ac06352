"""What must hold on a cluster: lost executors, and joins too large to broadcast."""

from functools import partial

import pytest

from farelens import runtime
from farelens.llm import queries, window_index
from tests.harness import run_actions_concurrently, setting, collect_with_shuffle_loss
from tests.llm.made_up import add_typos, generate_text

BROADCAST_QUERIES = [
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.page_texts,
    queries.repeated_spans,
]


@pytest.fixture
def warehouse(frame, tmp_path):
    """A third of the documents are one text, a third its near copies, and all pages one host."""
    hot = generate_text(0, 400)
    passage = generate_text(1, 55)
    texts = [
        [hot, add_typos(hot, n), f"{generate_text(n)} {passage}"][n % 3]
        for n in range(150)
    ]
    pages = [
        (n, "//host", f"<div class=main>{text}</div>ad") for n, text in enumerate(texts)
    ]
    tables = {
        "documents": frame(enumerate(texts), "doc_id long, text string"),
        "benchmark": frame([(0, passage)], "item_id long, text string"),
        "pages": frame(pages, "page_id long, url string, html string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_results_are_the_same_when_nothing_counts_as_small(
    spark, warehouse, monkeypatch
):
    def results():
        def run(query):
            return sorted(query(spark, warehouse).collect())

        finished = run_actions_concurrently(
            {query.__name__: partial(run, query) for query in BROADCAST_QUERIES}
        )
        return {name: future.result() for name, future in finished.items()}

    usual = results()
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert results() == usual


def window_links(spark, warehouse):
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").toDF("id", "text")
    return window_index.find_reference_links(documents.repartition(4, "id"), 13, 64)


@pytest.mark.parametrize("query", [queries.shard_assignment, window_links])
def test_a_result_survives_the_loss_of_shuffle_output(
    spark, warehouse, monkeypatch, query
):
    monkeypatch.setattr(window_index, "TEXT_BYTES_PER_BUCKET", 20_000)
    undisturbed, disturbed, shuffles = collect_with_shuffle_loss(
        query(spark, warehouse)
    )
    assert shuffles >= 2 and sorted(disturbed) == sorted(undisturbed)

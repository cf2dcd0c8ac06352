"""Test the built-in corpus queries on the sample warehouse against brute-force and SQL results."""

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from farelens.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.harness import run_actions_concurrently
from tests.llm import brute_force

NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.shard_assignment,
]
NON_NATIVE_QUERIES = [
    queries.near_duplicate_groups,
    queries.token_round_trip,
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.page_texts,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(sample_warehouse):
    def read_as_dict(table_name, key_col, value_col):
        table = pq.read_table(f"{sample_warehouse}/{table_name}.parquet")
        return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))

    return read_as_dict


@pytest.fixture(scope="module")
def texts(stored):
    return stored("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def rows_of(spark, sample_warehouse):
    def run_query(query):
        return sorted(query(spark, sample_warehouse).collect())

    futures = run_actions_concurrently(
        {
            query: partial(run_query, query)
            for query in NATIVE_QUERIES + NON_NATIVE_QUERIES
        }
    )
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", [queries.repeated_spans, queries.nearest_vectors])
def test_query_matches_reference_sql(spark, sample_warehouse, query):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, sample_warehouse), sql, sample_warehouse)


def test_benchmark_contamination(rows_of, texts, stored):
    benchmark_items = stored("benchmark", "item_id", "text").values()
    rows = rows_of(queries.benchmark_contamination)
    assert [row.doc_id for row in rows] == sorted(texts) and any(
        row.contaminated for row in rows
    )
    for row in rows:
        text = texts[row.doc_id]
        if any(item in text for item in benchmark_items):
            assert row.contaminated and row.similarity == 1
        elif row.contaminated:
            max_similarity = max(
                brute_force.max_window_similarity(text, item)
                for item in benchmark_items
            )
            assert 0.8 <= row.similarity <= max_similarity + 1e-12


def test_secret_findings(rows_of, texts):
    rows = rows_of(queries.secret_findings)
    assert [row.doc_id for row in rows] == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = brute_force.find_base_secrets(texts[row.doc_id])
        kind_counts = Counter(s[0] for s in spans)
        formatted_spans = [":".join(map(str, s)) for s in spans]
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_near_duplicate_groups(rows_of, texts):
    expected = brute_force.near_duplicate_groups(list(texts.items()))
    assert rows_of(queries.near_duplicate_groups) == sorted(expected)


def test_token_round_trip(rows_of, texts):
    token_ids = dict(
        zip(
            texts,
            brute_force.build_tiktoken_encoding().encode_ordinary_batch(texts.values()),
        )
    )
    assert rows_of(queries.token_round_trip) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(",".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_shard_assignment(rows_of, texts):
    rows = rows_of(queries.shard_assignment)
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(r.size for r in shard_rows) == pytest.approx(
            sum(r.size for r in rows) / 8, rel=0.01
        )


def test_deduplicated_lines(rows_of, texts):
    expected = brute_force.remove_duplicate_lines(list(texts.items()))
    assert [row[:2] for row in rows_of(queries.deduplicated_lines)] == sorted(
        expected.items()
    )


def test_quality_scores_on_held_out_labels(rows_of, texts, stored):
    labels = stored("labels", "doc_id", "quality")
    rows = rows_of(queries.quality_scores)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(texts)
    ]
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_page_texts(rows_of, stored):
    def extract_article_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in stored("pages", "page_id", "html").items()
    }
    rows = rows_of(queries.page_texts)
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_warehouse, monkeypatch, capsys, query
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    query(spark, sample_warehouse).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )

"""Test secret scanning. All credentials in this file are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from farelens.llm.secret_scan import (
    generate_training_samples,
    scan_secrets,
    train_markov_ratio,
)
from farelens.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS

SAMPLES_SCHEMA = "sample string, is_random boolean"
WORDS = """account buffer client config create default element factory handler index length listener
manager message number option parent reader request result server session stream string table update
value window writer""".split()


def random_key(rng):
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )


def random_identifier(rng):
    first, *rest = rng.sample(WORDS, 4)
    return rng.choice([first + "".join(map(str.title, rest)), "_".join([first, *rest])])


@pytest.fixture(scope="module")
def model(spark, sample_warehouse):
    documents_df = read_table(spark, sample_warehouse, "documents")
    return train_markov_ratio(
        generate_training_samples(documents_df, training_texts=100, random_samples=500)
    )


def test_rule_based_findings_match_reference_regexes(corpus, collected, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "pAsswd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
        "AKIA",
    ]
    fragments += ["ABCDEF123456", "0123456789abcdef", "short", "token=", "password = '"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefgh", "🙂 secret=12345678 " * 3_000]
    rows = collected(
        scan_secrets(corpus([*enumerate(texts), (0, texts[0]), (None, None)]), model)
    )

    assert len(rows) == len(texts) + 2
    for row in rows:
        rule_spans = [span[:3] for span in row.secrets if span.kind != "random"]
        assert rule_spans == brute_force.find_base_secrets(row.text)
        assert row.secrets == sorted(row.secrets, key=lambda span: span.start)
    assert {span.kind for row in rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_model_flags_standalone_keys_but_not_identifiers(corpus, collected, model):
    rng = random.Random(2)
    keys = [random_key(rng) for _ in range(100)]
    identifiers = [random_identifier(rng) for _ in range(100)]
    texts = [f"é {token} ok" for token in keys + identifiers] + [f"token={keys[0]}"]
    findings = [
        row.secrets for row in collected(scan_secrets(corpus(enumerate(texts)), model))
    ]
    assert (
        sum(
            spans == [("random", 2, 2 + len(key), 2)]
            for spans, key in zip(findings, keys)
        )
        >= 97
    )
    assert sum(map(bool, findings[100:200])) <= 3
    assert findings[200] == [("assign", 0, 6 + len(keys[0]), 6)]


def test_model_findings_do_not_overlap_assignment_findings(corpus, collected, model):
    rng = random.Random(4)
    assignment = "token=" + ".".join(random_key(rng) for _ in range(3))
    standalone_key = random_key(rng)
    (row,) = collected(
        scan_secrets(corpus([(1, f"{assignment} {standalone_key}")]), model)
    )
    assert [row.text[span.start : span.end] for span in row.secrets] == [
        assignment,
        standalone_key,
    ]


def test_held_out_accuracy_on_labelled_samples(frame):
    rng = random.Random(3)
    samples = [
        (random_key(rng), True) if n % 2 else (random_identifier(rng), False)
        for n in range(900)
    ]
    edge_cases = [(None, True), ("", False), ("abc", None), ("漢字", False)]
    trained_model = train_markov_ratio(
        frame(samples[:600] + edge_cases, SAMPLES_SCHEMA)
    )
    predictions_df = frame(samples[600:], SAMPLES_SCHEMA).select(
        "is_random", trained_model.score(F.col("sample")) > 0
    )
    assert all(label == prediction for label, prediction in predictions_df.collect())


def test_handles_empty_corpus(corpus):
    untrained_model = train_markov_ratio(
        generate_training_samples(corpus([]), random_samples=0)
    )
    assert set(untrained_model.log_ratios) == {0}
    assert scan_secrets(corpus([]), untrained_model).collect() == []

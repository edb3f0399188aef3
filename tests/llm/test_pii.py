"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.brute_force import find_rule_based_spans
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.pii import fit_span_model, redact_personal_data, with_personal_data
from wickline.llm.pii_examples import generate_examples


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, model):
    parts = [
        "a@b.c",
        "@",
        ".",
        "-",
        "+",
        " ",
        "_x",
        "1",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "😀",
        "é",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "+1 (555) 010-9999",
        "\n",
        "9" * 12,
        "٣",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "ü a@b.co " * 5000,
    ]
    scanned = with_personal_data(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    for row in collect_rows(scanned.select("text", "spans")):
        rule_based_spans = [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["certain"]
        ]
        assert rule_based_spans == find_rule_based_spans(row["text"]), row["text"]


def test_scans_long_run_of_email_characters_in_linear_time(spark, model):
    docs = documents(
        spark, [(1, "a" * 1_000_000 + " @ : 1 x at y.z " + "a." * 500_000)]
    )
    assert with_personal_data(docs, model).first().spans == []


def test_span_model_accuracy_on_held_out_examples(spark, model):
    held_out = generate_examples(spark, 4000).exceptAll(generate_examples(spark))
    predictions = with_personal_data(
        held_out.withColumnRenamed("spans", "truth"), model
    )
    is_correct = F.expr("spans.start = truth.start AND spans.end = truth.end")
    assert predictions.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97


def test_redacts_based_on_format_and_context(spark, model):
    digest = "3f9a1c0b7e5d4a6f8b2c9e1d0a7b6c5d4e3f2a1b"
    cases = {
        "Grüße an jo@example.org, von 10.0.0.1!": "Grüße an [EMAIL], von [IP]!",
        "+1 (555) 010-9999 4111111111111111@example.org": "+1 [TELEPHONE] [EMAIL]",
        "😀 +1 (555) 010-9999 😀": "😀 [PHONE] 😀",
        "write to jo at example dot com": "write to [MAILBOX]",
        "card 1234 5678 9012 3456": "card [ACCOUNT]",
        "call 555-234-5678 now": "call [TELEPHONE] now",
        f'token = "{digest}"': 'token = "[SECRET]"',
        "pay DE89370400440532013000": "pay [IBAN]",
    }
    non_pii_texts = [
        "order 1234 5678 9012 3456",
        f"commit {digest}",
        "on 2024-03-15 at 10:20:30",
    ]
    cases |= {
        text: text for text in [*non_pii_texts, *EDGE_CASE_TEXTS, random_text(1, 2000)]
    }
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(cases), (None, "a@b.cd"), (None, "a@b.cd")])
    )
    redacted = redact_personal_data(docs, model)
    assert redacted.columns == docs.columns
    expected = [(None, "[EMAIL]"), (None, "[EMAIL]"), *enumerate(cases.values())]
    assert collect_sorted_values(redacted, "doc_id", "text") == expected


def test_untrained_model_detects_only_rule_based_spans(spark):
    untrained_model = fit_span_model(generate_examples(spark, 0))
    docs = documents(spark, [(1, "a@b.cd call 555-234-5678")])
    assert (
        redact_personal_data(docs, untrained_model).first().text
        == "[EMAIL] call 555-234-5678"
    )
    assert with_personal_data(documents(spark, []), untrained_model).count() == 0

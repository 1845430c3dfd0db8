"""Tests for PII detection and redaction. All addresses, numbers and keys are fictional."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from afterdesk.llm import pii, queries
from afterdesk.llm.pii_examples import generate_synthetic_annotations
from afterdesk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    to_sorted_tuples,
    documents_from_texts,
    edge_case_documents,
    prose,
)


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def luhn_checksum(value):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and not luhn_checksum(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.default_detector(spark)


def redact_texts(spark, detector, texts):
    rows = pii.redact_pii(documents_from_texts(spark, texts), detector).collect()
    return [row.text for row in sorted(rows)]


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        "+",
        " ",
        "_",
        "(",
        "😀",
        "é",
        "x",
        "1",
        "255",
        "256",
        "0007",
    ]
    fragments += ["1.2.3", "4111 1111 1111 1111", "+49 30 123456", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_000)]
    for row in pii.detect_pii(documents_from_texts(spark, texts), detector).collect():
        rule_based_spans = [span[:3] for span in row.spans if span.certain]
        assert sorted(rule_based_spans) == sorted(reference_spans(texts[row.doc_id]))


def test_sample_document_digests_match_reference(
    spark, small_dir, detector, monkeypatch
):
    monkeypatch.setattr(pii, "default_detector", lambda _: detector)
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.split(",")[: len(serialized_spans)] == serialized_spans


def test_context_disambiguates_identical_formats(spark, detector):
    digest = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "Please call me on 415-555-0132 today": "Please call me on [PHONE] today",
        "Her SSN is 078-05-1120.": "Her SSN is [NATIONAL_ID].",
        "He was born on 12.03.1984 in Ulm": "He was born on [BIRTH_DATE] in Ulm",
        f'x token = "{digest}" y': 'x token = "[SECRET]" y',
        "Mail jane.doe [at] example [dot] org now": "Mail [EMAIL] now",
        "Pay to DE89 3704 0044 0532 0130 00, please": "Pay to [ACCOUNT], please",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
    }
    non_pii = [
        "Your order 415-555-0132 has shipped",
        "It was published on 12.03.1984 in Ulm",
        f"fixed in commit {digest}",
        "Licensed under the Apache License, Version 2.0. We meet at 10:30:15, look at example.org",
        "pi is 3.1415926535897932 and the file has 1073741824 bytes",
    ]
    assert redact_texts(spark, detector, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_context_cues_in_german_french_and_spanish(spark, detector):
    redactions = {
        "Sie wurde geboren am 12.03.1984 in Ulm": "Sie wurde geboren am [BIRTH_DATE] in Ulm",
        "Elle est NÉE LE 12.03.1984 à Lyon": "Elle est NÉE LE [BIRTH_DATE] à Lyon",
        "Mi tarjeta 4111 1111 1111 1112 falla": "Mi tarjeta [ACCOUNT] falla",
        "Mein Konto 12345678 bitte": "Mein Konto [ACCOUNT] bitte",
    }
    non_pii = ["Ihre Bestellung 415-555-0132 kommt", "Su pedido 415-555-0132 llega"]
    assert redact_texts(spark, detector, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_number_failing_luhn_check_requires_context_cue(spark, detector):
    rng = random.Random(1)
    invalid_numbers = [
        n for _ in range(60) if luhn_checksum(n := str(rng.randrange(10**15, 10**16)))
    ]
    non_pii = [
        f"{prose(i, 8)} {number} {prose(-i, 8)}"
        for i, number in enumerate(invalid_numbers)
    ]
    redactions = {
        "My card 4111 1111 1111 1112 was refused": "My card [ACCOUNT] was refused",
        "and 4111.1111.1111.1111 too": "and [ACCOUNT] too",
    }
    assert redact_texts(spark, detector, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    held_out = generate_synthetic_annotations(spark, 9_000).collect()[8_000:]
    detections = pii.detect_pii(
        documents_from_texts(spark, [row.text for row in held_out]), detector
    )
    rows = detections.select("doc_id", F.size("spans") > 0).collect()
    outcomes = [(bool(held_out[doc_id].spans), flagged) for doc_id, flagged in rows]
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.98 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, True)))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, detector):
    texts = [
        "\ufeff😀 a@b.co\ufeffé 10.0.0.1",
        "10.0.0.1@b.co!",
        "+1 555 010 0199@b.co and",
    ]
    expected = ["\ufeff😀 [EMAIL]\ufeffé [IP]", "[EMAIL]!", "[PHONE] and"]
    assert redact_texts(spark, detector, texts) == expected


def test_long_and_adversarial_texts(spark, detector):
    non_pii = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " 1",
        "+1" + " " * 100_000,
    ]
    many_emails = "é a@b.co " * 20_000
    long_prefix = prose(0, 50_000)
    actual = redact_texts(
        spark,
        detector,
        [*non_pii, many_emails, long_prefix + " a@b.co", "a@" + "b." * 50_000 + "c"],
    )
    assert actual == [
        *non_pii,
        "é [EMAIL] " * 20_000,
        long_prefix + " [EMAIL]",
        "[EMAIL]",
    ]


def test_edge_case_documents_pass_through_without_python_udf_or_shuffle(
    spark, detector
):
    docs = edge_case_documents(spark).coalesce(1)
    result = pii.redact_pii(docs, detector)
    assert result.columns == docs.columns
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(docs.collect())
    assert not re.search("Python|Exchange", get_executed_plan(result))
    assert pii.detect_pii(documents(spark, []), detector).collect() == []

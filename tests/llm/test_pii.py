"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic or published examples."""

import hashlib
import random
import re

from feedtide.llm.pii import find_pii, redact_pii
from feedtide.llm.queries import BASE_KINDS, personal_data, read_corpus_table
from tests.llm.support import (
    assert_no_python_udfs_or_cross_joins,
    documents,
    with_conflicting_columns,
)
from tests.support import data_dir, rows

CARD_NUMBER = "4111 1111 1111 1111"
# Dummy value for tests; not a real credential.
SECRET_KEY = "0a1b2c3d4e5f6a7b8c9d0e1f"


def luhn(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    pii_df = find_pii(with_conflicting_columns(documents(spark, enumerate(texts))))
    return [
        [tuple(span) for span in spans] for _, spans in rows(pii_df, "doc_id", "pii")
    ]


def test_corpus_spans_match_reference_patterns(spark, capsys):
    result = personal_data(spark, data_dir("sf0.01"))
    assert_no_python_udfs_or_cross_joins(result, capsys)
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, data_dir("sf0.01")), "doc_id", "text"
    ):
        spans = reference_spans(text)
        base_spans_str = ",".join("%s:%d:%d" % span for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        credential_spans = [
            ("credential", *match.span(1))
            for match in re.finditer('(?i)token[^ ]* =[^ ]* "([0-9a-f]{40})"', text)
        ]
        all_spans_str = ",".join("%s:%d:%d" % span for span in spans + credential_spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans_str.encode()).hexdigest(),
                all_spans_str,
            )
        )
    assert rows(result.drop("top_score")) == expected
    assert all(any(row[column] for row in expected) for column in (1, 2, 3, 4))
    assert any("credential" in row[-1] for row in expected)


def test_random_text_spans_match_reference_patterns(spark):
    fragments = [
        *"@..-+ (1207a_\n",
        "é",
        "\U0001f642",
        "٣",
        "255",
        "256",
        "0000000000001",
    ]
    fragments += ["b@c.de", CARD_NUMBER, "1.2.3", "+49 "]
    rng = random.Random(5)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)),
    ]
    actual = [
        [span[:3] for span in spans if span[0] in BASE_KINDS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        f"paid {CARD_NUMBER}": [("card", 0.8)],
        f"my CARD is {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the order": [("card", 0.6)],
        f"card {'x' * 40} {CARD_NUMBER} discard": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.85)],
        "Konto DE89370400440532013000": [("iban", 1.0)],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "SSN 078-05-1120": [("ssn", 0.75)],
        "part 078-05-1120": [],
        "SSN 666-05-1120": [],
        "routing 123456780": [("routing", 0.65)],
        "routing 123456781": [],
        "Téléphone (212) 555-0142": [("local_phone", 0.7)],
        "call +1 (212) 555-0142": [("phone", 1.0)],
        "(212) 555-0142": [],
        f"API_KEY={SECRET_KEY}": [("credential", 0.65)],
        f"Authorization: Bearer {SECRET_KEY}==": [("credential", 0.65)],
        f"file {SECRET_KEY}": [],
        f"public key {SECRET_KEY}": [],
        f"token {SECRET_KEY * 30}": [],
        "token = put_your_own_token_here_1": [],
        f"password {'a1' * 16}": [],
    }
    assert [
        [(span[0], span[3]) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_long_texts_scan_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 1_000_000 + " x@y.z",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "é x@y.z" * 30_000,
    ]
    actual = collect_pii_spans(spark, texts)
    assert [len(spans) for spans in actual] == [1, 0, 0, 1, 30_000]
    assert [actual[n][-1][1:3] for n in (0, 3, 4)] == [
        (1_000_001, 1_000_006),
        (0, 400_003),
        (209_995, 210_000),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    texts = [
        "\U0001f642 1.2.3.4@b.de, 9.9.9.9",
        f"a@b.{CARD_NUMBER}!",
        "clean",
        "clean",
        "",
        None,
    ]
    redacted_df = redact_pii(documents(spark, [(None, text) for text in texts]))
    expected = [None, "", "<email>!", "clean", "clean", "\U0001f642 <email>, <ip>"]
    assert rows(redacted_df, "text") == [(text,) for text in expected]
    assert redact_pii(documents(spark, [])).collect() == []

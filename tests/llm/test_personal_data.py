"""All addresses and numbers in this module are synthetic or published examples."""

import hashlib
import re
from random import Random

import pytest

from barolake.llm.jobs import personal_data_spans
from barolake.llm.personal_data import find_personal_data
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"0123456789 .-+()@_aZ😀é\n",
    "255.",
    "256.",
    "10.0.0.1",
    "a@b.c",
    "+1 (555) ",
    CARD,
]


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(found)))
    )
    return 16 <= len(extract_digits(found)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_high_confidence_pii_spans_match_reference_regexes(spark):
    random_texts = [
        "".join(Random(seed).choices(FRAGMENTS, k=40)) for seed in range(600)
    ]
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        *random_texts,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = [
        (doc_id, [span[:3] for span in spans if span.kind in REFERENCE_RULES])
        for doc_id, spans in find_personal_data(documents(spark, rows))
        .drop("redacted")
        .collect()
    ]
    assert_same_rows(
        actual, [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


REDACTIONS = {
    None: None,
    "": "",
    "😀 jo@mail.invalid\ufeff, é 192.0.2.7": "😀 [EMAIL]\ufeff, é [IP]",
    "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "pay [IBAN] or [IBAN]",
    "pay GB83 WEST 1234 5698 7654 32": "pay GB83 WEST 1234 5698 7654 32",
    "Amex 3782 822463 10005": "Amex [SHORT_CARD]",
    "Amex 3782 822463 10006": "Amex 3782 822463 10006",
    "lot 3782 822463 10005": "lot 3782 822463 10005",
    "TÉLÉPHONE (202) 555-0123": "TÉLÉPHONE [LOCAL_PHONE]",
    "hotel 202-555-0123": "hotel 202-555-0123",
    "call about order 202-555-0123": "call about order 202-555-0123",
    "078-05-1120 is my SSN": "[SSN] is my SSN",
    "SSN 000-05-1120": "SSN 000-05-1120",
    "from 2001:db8::8a2e:7334, at 12:30:45": "from [IPV6], at 12:30:45",
    "+12025550123@mail.invalid!": "[EMAIL]!",
    "+1 202 555 0123x@mail.invalid!": "[PHONE]!",
    "1 " * 100_000 + "x" * 200_000 + "@": "1 " * 100_000 + "x" * 200_000 + "@",
    "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
}


def test_redaction_respects_validators_and_context(spark):
    rows = (
        find_personal_data(documents(spark, enumerate(REDACTIONS)))
        .drop("spans")
        .collect()
    )
    assert [text for _, text in sorted(rows)] == list(REDACTIONS.values())


def test_context_adjusts_score_without_dropping_high_confidence_pii(spark):
    texts = [f"order {CARD}", CARD, f"{CARD} is my card"]
    rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    assert [row.spans[0].score for row in rows] == pytest.approx([0.6, 0.8, 1.0])


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_job_computes_span_digests_without_python_udfs_or_shuffle(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = personal_data_spans(spark, medium_dir)
    assert_same_rows(result, expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)

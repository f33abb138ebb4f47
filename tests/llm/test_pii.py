"""PII detection and redaction tests. All addresses and numbers are synthetic or published test values."""

import random
import re

from pillarwatch.llm.pii import BASIC_RECOGNIZERS, detect_pii, redact
from tests.llm import brute_force, corpora
from tests.llm.brute_force import collect_by_id

FRAGMENTS = [
    *[
        "ann@example.com",
        "a@b.c_d@e.f",
        "x@y",
        "@",
        ".",
        "-",
        "+",
        " ",
        " ",
        "\n",
        "é😀",
        "(",
        ")",
        "7",
        "order ",
    ],
    *[
        "10.0.0.255",
        "1.2.3.256",
        "0001.02.3.4",
        "1.2.3.4.5.6.7.8",
        "99999999999999999999.1.1.1",
    ],
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "6011000990139424",
        "+1 (202) 555-0143",
        "+49 30 1",
        "+1234567",
    ],
]


def collect_pii_kinds(df) -> dict[int, list[str]]:
    return {
        doc_id: [span.kind for span in spans]
        for doc_id, (spans,) in collect_by_id(df, "spans").items()
    }


def test_basic_recognizer_spans_match_brute_force(untidy):
    rng = random.Random(1)
    generated_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(600)
    ]
    texts = corpora.assign_random_ids(rng, [*generated_texts, *corpora.EDGE_CASE_TEXTS])
    basic_kinds = {recognizer.kind for recognizer in BASIC_RECOGNIZERS}
    detections = collect_by_id(detect_pii(untidy(texts)), "spans")
    spans = {
        doc_id: [span[:3] for span in row[0] if span.kind in basic_kinds]
        for doc_id, row in detections.items()
    }
    assert spans == {
        doc_id: brute_force.find_pii_spans(text) for doc_id, text in texts.items()
    }


def test_extended_recognizers_validate_checksums_and_context(documents):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": ["iban", "iban"],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "+1 (202) 555-0143 4111111111111111 4111111111111112": [
            "adjoining_card",
            "adjoining_phone",
        ],
        "serial 4111111111111111 2024": [],
        "Amex card 3782 822463 10005": ["short_card"],
        "Amex card 3782 822463 10006": [],
        "just 3782 822463 10005": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "(202) 555-0143 is my phone": ["local_phone"],
        "phone order 202-555-0143": [],
        "version 1.2.3.4": ["ip"],
    }
    assert collect_pii_kinds(detect_pii(documents(dict(enumerate(expected))))) == dict(
        enumerate(expected.values())
    )


def test_context_adjusts_confidence_score(documents):
    detections = collect_by_id(
        detect_pii(
            documents({0: "version 1.2.3.4", 1: "1.2.3.4", 2: "Server 1.2.3.4"})
        ),
        "spans",
    )
    assert [detections[doc_id][0][0].score for doc_id in range(3)] == [0.55, 0.75, 1.0]


def test_handles_long_inputs_and_many_matches(documents):
    texts = {
        1: "a" * 10**6 + " @",
        2: "1" * 10**6,
        3: "+" + "1 " * 10**5,
        4: "a@b" + ".c" * 10**5,
    }
    texts[5] = "a@b.c " * 20_000
    assert collect_pii_kinds(detect_pii(documents(texts))) == {
        1: [],
        2: [],
        3: [],
        4: ["email"],
        5: ["email"] * 20_000,
    }


def test_redaction_merges_overlapping_spans(documents):
    texts = {1: "é ann@10.0.0.1, 10.0.0.2!", 2: "nothing", 3: None}
    assert collect_by_id(redact(documents(texts)), "text") == {
        1: ("é [EMAIL], [IP]!",),
        2: ("nothing",),
        3: ("",),
    }


def test_query_plan_has_no_python_udfs(documents, capsys):
    detect_pii(documents({1: "a@b.c"})).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert detect_pii(documents({})).collect() == []

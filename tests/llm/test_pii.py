"""Tests for PII detection. All names, addresses and numbers, including their obfuscated forms, are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import jobs
from loanrisk.llm.deobfuscation import NormalizedText
from loanrisk.llm.pii import find_personal_data, find_spans, redact_personal_data
from tests.llm.corpus import documents

TEXT_FRAGMENTS = [
    *"@@..  -+(_a1",
    "25",
    "256",
    "1.2.3",
    "b.c",
    "4111 1111 1111 1111",
    "+49 30 123456",
    "[at]",
    " two",
]
FUZZ_TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "\u200b", "１", "İ", "😀", " dot ", "ﬁ"]),
    max_size=25,
).map("".join)


def reference_pii_spans(text):
    """Return the PII spans found by directly applying the regex and validator for each of the four types."""

    def extract_digits(value):
        return [int(digit) for digit in re.sub(r"\D", "", value)]

    def passes_luhn(value):
        return (
            sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1000, derandomize=True, database=None)
@given(FUZZ_TEXTS)
def test_plain_spans_match_reference_and_offsets_map_to_source(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_pii_spans(text)
    normalized = NormalizedText(text)
    source_spans = [
        normalized.source_span(offset, offset + 1)
        for offset in range(len(normalized.text))
    ]
    assert source_spans == sorted(source_spans) and all(
        0 <= start < end <= len(text) for start, end in source_spans
    )
    assert all(
        text[slice(*span)] == char
        for char, span in zip(normalized.text, source_spans)
        if char in "_😀İ"
    )


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)example.org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo @ example.org"),
        ("email", "jо＠ехample．org"),
        ("email", "jo@\u200bexample\u00ad.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 1111 ONE-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏–１１１１–١١١١–1111"),
        ("phone", "plus one five five five 010 null eins zwei drei"),
    ],
)
def test_obfuscated_pii_is_reported_with_exact_source_offsets(kind, disguised):
    text = f"İ 😀 ﬁve\u200b [dot] seven… write: {disguised}; thanks"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at ten.",
        "One, two, three or four; a dot here.",
        "Привет, мир. Это 1.2.3",
        "a plus",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_overlapping_plain_and_obfuscated_spans_are_both_reported():
    assert find_spans("jo [dot] doe@example.org") == [
        ("email", 0, 24, True),
        ("email", 9, 24, False),
    ]


@pytest.mark.parametrize(
    "filler", ["a", "9", "a@", " at a", "one ", "+1", "1.", "a@b.c"]
)
def test_runtime_stays_linear_on_adversarial_input(filler):
    start_time = time.process_time()
    assert find_spans(filler * 100_000 + "; 192.0.2.1")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, by_tag):
    assert all(
        row.pii_spans == [] for row in by_tag(find_personal_data(odd_docs)).values()
    )
    assert find_personal_data(no_docs).collect() == []


def test_redaction_replaces_only_pii_spans(spark, odd_docs, no_docs, by_tag):
    expected_by_text = {
        "😀 ﬁve: jo [dot] doe@example.org, or 192[.]0[.]2[.]17": "😀 ﬁve: <email>, or <ip>",
        "jo@192.0.2.1.example.org; +49 30 123456": "<email>; <phone>",
        "Ｌｏｏｋ at one dot": "Ｌｏｏｋ at one dot",
    }
    rows = sorted(redact_personal_data(documents(spark, expected_by_text)).collect())
    assert [row.text for row in rows] == list(expected_by_text.values())
    assert by_tag(redact_personal_data(odd_docs)) == by_tag(odd_docs)
    assert redact_personal_data(no_docs).isEmpty()


def test_personal_data_job_counts_and_hashes_plain_spans(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.personal_data(spark, sample_dir).collect()
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:7] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert len(rows) == len(texts) and any(row.spans for row in rows)

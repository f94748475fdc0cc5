"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corater.llm import queries
from corater.llm.disguises import RewrittenText
from corater.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_spans,
    mask_spans,
    redact_personal_data,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    write_documents,
)
from tests.support import assert_rows_equal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- ()1é😀＠\u200b",
    "255",
    "256",
    "007",
    "4111",
    "1111",
    "x.y",
    " at ",
    " dot ",
    "[at]",
    "one two",
]
FRAGMENTS += ["&#64;", "&#1;", "&#xD800;", "&#9999999;", "%40", "_at_", "_dot_"]


def find_regex_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        if kind == "card":
            luhn_digits = (
                2 * digit - 9 * (digit > 4) if i % 2 else digit
                for i, digit in enumerate(digits)
            )
            return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *m.span())
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]


def test_null_or_empty_text_has_no_findings(spark, tmp_path):
    findings_df = queries.personal_data_findings(
        spark, write_documents(tmp_path, [(1, None), (2, "")])
    )
    assert_rows_equal(
        findings_df, [(n, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "") for n in (1, 2)]
    )


def test_sample_corpus_findings_match_reference_regexes(spark, medium_dir):
    expected = []
    for row in read_rows(medium_dir):
        spans = find_regex_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_TYPES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert all(any(row[i] for row in expected) for i in range(1, 5))
    assert_rows_equal(queries.personal_data_findings(spark, medium_dir), expected)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_plain_spans_match_reference_regexes(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_regex_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane.doe [at] example (dot) org"),
        ("email", "jane{AT}example[.]org"),
        ("email", "jane dot doe AT mail dot example DOT org"),
        ("email", "jane @ example.org"),
        ("email", "jane at example.org"),
        ("email", "jane  [at]  example.org"),
        ("email", "jane\tat  example\n dot  org"),
        ("email", "&#106;ane&#x40;example&period;or&#103;"),
        ("email", "jane&#65312;example.org"),
        ("email", "jane%40example.org"),
        ("email", "jane_doe_AT_mail_dot_example_DOT_org"),
        ("phone", "&plus;1&nbsp;202&nbsp;555&nbsp;0142"),
        ("email", "jаnе＠exa\u200bmple.оrg"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four one one one 1111–1111 one-one-one-one"),
        ("phone", "plus one two zero two five five five zero one four two"),
        ("phone", "+eins zwei null zwei 555 ٠١٤٢"),
    ],
)
def test_obfuscated_pii_is_found_at_original_offsets(kind, disguise):
    prefix = "😀 İ ﬁne\u00ad, one two [dot] so: "
    assert find_spans(f"{prefix}{disguise} ok") == [
        (kind, len(prefix), len(prefix) + len(disguise), True)
    ]


PROSE_SAMPLES = [
    "Meet at noon. Then look at example.org",
    "one two three go",
    "the dot com years",
    "at this point we agree",
    "Look at this dot product",
    "We met at the dot com party",
    "They stared at one dot on the map",
    "It stops at some point in time",
    "The paper was published at example.org",
    "Tickets at www.example.com and details at example.com",
    "Find the manual at example.org/help",
    "The train leaves at 5.30 and the bug is at main.py:12",
    "Visit us at example dot com",
]


@pytest.mark.parametrize("text", PROSE_SAMPLES)
def test_prose_is_not_flagged(text):
    assert find_spans(text) == []


def test_precision_and_recall_on_obfuscated_emails():
    mailboxes = ["jane", "j.doe42", "sales", "billing"]
    hosts = ["example.org", "mail.example.de", "example.co.uk"]
    separators = product(
        [" at ", "  AT ", " [at] ", "(at)", " @ "], [".", " dot ", " [dot] "]
    )
    positives = [
        name + at + host.replace(".", dot)
        for name, host, (at, dot) in product(mailboxes, hosts, separators)
    ]
    n_true_positives = sum(
        find_spans(f"Mail: {text} now") == [("email", 6, 6 + len(text), True)]
        for text in positives
    )
    # The last two samples are indistinguishable from obfuscated email addresses.
    negatives = [
        *PROSE_SAMPLES,
        "the engineers at example.com",
        "prices at example dot com",
    ]
    n_false_positives = sum(len(find_spans(text)) for text in negatives)
    assert (
        n_true_positives / len(positives) >= 0.93
        and n_true_positives / (n_true_positives + n_false_positives) >= 0.98
    )


@pytest.mark.parametrize(
    "text",
    ["row.created_at_utc.isoformat()", "torch_dot_product", "up 5%40 times &#38; more"],
)
def test_code_and_markup_are_not_flagged(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "+1",
        "a@",
        "one ",
        " at a",
        "(",
        " dot",
        "а",
        "_at_a",
        "&#1",
    ],
)
def test_long_repetitive_input_takes_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start < 5


def test_spans_map_to_source_across_longer_shorter_and_empty_replacements():
    rewritten = RewrittenText("abcdefg", [(1, 2, "XYZ"), (2, 3, ""), (4, 6, "Q")])
    assert rewritten.text == "aXYZdQg"
    spans = [(0, 1), (2, 4), (4, 5), (3, 6), (6, 7)]
    assert [rewritten.source_span(*span) for span in spans] == [
        (0, 1),
        (1, 2),
        (3, 4),
        (1, 6),
        (6, 7),
    ]


def test_overlapping_spans_merge_into_one_mask():
    text = "call +192.168.10.20 99 now"
    assert mask_spans(text, find_spans(text)) == "call [PHONE] now"


def test_redaction_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (7, "😀 jane [at] example.org, 192.0.2.1")]
    expected = [
        *((row[0], row[1] or "") for row in make_edge_case_rows()),
        (7, "😀 [EMAIL], [IP]"),
    ]
    assert_rows_equal(
        redact_personal_data(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()

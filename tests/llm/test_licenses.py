"""Test license phrase matching against SQL, and on edited, reordered or truncated notices. The documents are synthetic."""

import random
import re

import pytest

from corater.llm import queries, queries_sql
from corater.llm.license_templates import NOTICES, Template
from corater.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
    prose,
    run_sql,
    write_documents,
)
from tests.support import assert_rows_equal, collect_rows

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}
PHRASES = [
    "MIT License",
    "mit license " * 300,
    "general public",
    "the general\npublic...LICENSE and Apache_License, mit",
    "permit license, mit licenses, mit\u00a0license, MİT license, mit é license",
    "general public mit license apache apache license",
]


def test_phrases_match_sql(spark, medium_dir, tmp_path):
    for data_dir in (
        medium_dir,
        write_documents(
            tmp_path,
            enumerate(
                [*make_edge_case_texts(), *PHRASES, *NOTICE_TEXT_BY_LABEL.values()]
            ),
        ),
    ):
        expected = run_sql(data_dir, queries_sql.LICENSE_PHRASES)
        assert_rows_equal(
            queries.license_findings(spark, data_dir).select(expected.column_names),
            expected,
        )


def test_labels_notices_and_short_license_names(spark, tmp_path, capsys):
    edited_notice = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any living human being")
        .replace("merge, publish, ", "")
    )
    cases = [
        (f"{prose(1)} {edited_notice} {prose(2)}", "mit"),
        (
            f"{NOTICE_TEXT_BY_LABEL['bsd']}\n{NOTICE_TEXT_BY_LABEL['isc']}".upper(),
            "bsd,isc",
        ),
        (NOTICE_TEXT_BY_LABEL["gpl"], "gpl"),
        (NOTICE_TEXT_BY_LABEL["lgpl"], "gpl,lgpl"),
        (
            "Licensed under CC BY-NC-SA 4.0. All rights reserved.",
            "all-rights-reserved,cc-by-nc-sa",
        ),
        (NOTICE_TEXT_BY_LABEL["bsd"][:90], ""),
        (prose(3, 5000), ""),
    ]
    result_df = queries.license_findings(
        spark, write_documents(tmp_path, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "labels"),
        [(n, case[1]) for n, case in enumerate(cases)],
    )
    scores = [
        score for _, score in sorted(collect_rows(result_df.select("doc_id", "score")))
    ]
    assert 0.9 < scores[0] < 1 and scores[1:] == [1, 1, 1, 1, 0, 0]
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_merges_nearby_diagonals_but_not_distant_or_reordered_matches(spark):
    head, tail = "a b c d e f", "g h i j k l"
    texts = [
        f"x {head} y y {tail} x",
        f"{head} {'y ' * 7}{tail}",
        "d e f a b c j k l g h i",
        f"{head} {tail} " * 2,
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)),
        [Template("own", f"{head} {tail}", 0.6)],
    )
    spans = [[(1, 15, 12 / 14)], [], [], [(0, 12, 1.0), (12, 24, 1.0)]]
    expected = [
        (n, [(start, end, 0, "own", score, True) for start, end, score in doc_spans])
        for n, doc_spans in enumerate(spans)
    ]
    assert_rows_equal(result_df.select("doc_id", "spans"), expected)


def expected_spans(
    words: list[str], template: list[str], min_score: float
) -> list[tuple]:
    trigrams = [
        [tuple(tokens[pos : pos + 3]) for pos in range(len(tokens) - 2)]
        for tokens in (words, template)
    ]
    hits = [
        (i - j, i, j)
        for i, doc_gram in enumerate(trigrams[0])
        for j, template_gram in enumerate(trigrams[1])
        if doc_gram == template_gram
    ]
    bands = []
    for hit in sorted(hits):
        if not bands or hit[0] - bands[-1][-1][0] > 6:
            bands.append([])
        bands[-1].append(hit)
    spans = []
    for band in bands:
        sorted_hits = sorted(hit[1:] for hit in band)
        start, (end, template_end), n_matched = sorted_hits[0][0], sorted_hits[0], 0
        for i, j in sorted_hits:
            if (n_new_words := min(3, i + 3 - end, j + 3 - template_end)) > 0:
                end = i + 3
                template_end = j + 3
                n_matched = n_matched + n_new_words
        spans.append((start, end, n_matched / max(len(template), end - start)))
    return [span for span in spans if span[2] >= min_score]


def test_spans_in_randomly_edited_notices_match_brute_force(spark):
    rng = random.Random(5)
    template = rng.choices("abcdefgh", k=40)

    def make_edited_notice() -> list[str]:
        edits = (
            rng.choices([[word], [], [word, *"x" * rng.randint(1, 9)]], [30, 2, 1])[0]
            for word in template
        )
        return [
            *rng.choices("abcdefghxy", k=rng.randrange(60)),
            *(word for edit in edits for word in edit),
        ]

    texts = [make_edited_notice() + make_edited_notice() for _ in range(60)]
    expected = [
        (n, *span)
        for n, words in enumerate(texts)
        for span in expected_spans(words, template, 0.5)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    result_df = scan_licenses(
        docs_df, [Template("own", " ".join(template), 0.5)]
    ).selectExpr("doc_id", "inline(spans)")
    assert_rows_equal(result_df.select("doc_id", "start", "end", "score"), expected)
    assert len(expected) > len(texts)


def test_null_ids_and_duplicate_rows_are_scanned_independently(spark):
    rows = [
        *make_edge_case_rows(),
        *[(None, "MIT License")] * 2,
        (100, "an Apache License"),
    ]
    result_df = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows_equal(
        result_df, [(row[0], (row[1] or "").count("License")) for row in rows]
    )


def test_empty_table_and_empty_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(make_documents_df(spark, []), [Template("none", "...")])

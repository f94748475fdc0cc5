"""Test language identification accuracy on held-out texts, and each signal in isolation. The pages are synthetic."""

import math
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from corater.llm import queries
from corater.llm.language_id import (
    identify_languages,
    identify_document_languages,
    identify_page_languages,
)
from corater.llm.tables import SCHEMAS, read_table
from corater.llm.trigram_model import TrigramModel
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

# This text is equally frequent in the training data of all three languages, so it is ambiguous on its own.
SHARED_WORDS = "taxi pizza video"
LANGUAGES = "de", "en", "fr"
TRAINING_ROWS = [
    (n, f"{prose(n + 50, 400, lang)[:1600]} {SHARED_WORDS * 40}", lang)
    for lang in LANGUAGES
    for n in range(16)
]


@pytest.fixture(scope="module")
def model(spark):
    return TrigramModel.fit(make_documents_df(spark, TRAINING_ROWS))


def hash_trigrams(text: str) -> list[int]:
    letters = [
        0,
        *(
            byte if chr(byte).isalpha() or byte > 127 else 0
            for byte in text.lower().encode()
        ),
        0,
    ]
    codes = (
        int.from_bytes(letters[i : i + 3])
        for i in range(len(letters) - 2)
        if letters[i + 1]
    )
    return [max(1, code * 0x9E3779B1 % 2**32 >> 16) for code in codes]


def test_likelihoods_match_out_of_fold_counts(model):
    def log_likelihood(text: str, lang: str) -> float:
        train_docs = (
            hash_trigrams(train_text)
            for _, train_text, label in TRAINING_ROWS
            if label == lang
        )
        counts = Counter(
            bucket
            for buckets in train_docs
            if (sum(buckets) + sum(hash_trigrams(text))) % 2
            for bucket in buckets
        )
        return (
            sum(
                math.log(0.99 * counts[bucket] / counts.total() + 0.01 / 2**16)
                for bucket in hash_trigrams(text)
            )
            / 3
        )

    texts = [
        TRAINING_ROWS[0][1],
        "a",
        "Ünd 12 nicht",
        *(prose(n, 9, "fr") for n in range(3)),
    ]
    uniform_log_prob = -math.log(2**16) / 3
    expected = [
        [
            *(log_likelihood(text, lang) for lang in LANGUAGES),
            len(hash_trigrams(text)) * uniform_log_prob,
        ]
        for text in texts
    ]
    assert model.read(pa.array(texts))[1].tolist() == [
        pytest.approx(scores, rel=1e-5) for scores in expected
    ]


def test_posteriors_match_row_by_row_bayes_rule(spark, model):
    hosts = ["a.one.de", "b.one.de", "two.de", "x.three.com", "four.fr", ""]
    texts = [prose(n, [1, 1, 2, 30][n % 4], LANGUAGES[n % 3]) for n in range(150)]
    tags = [*LANGUAGES, "it", None]
    rows = [
        (n, text, tags[n % 3 if n % 7 < 4 else n % 5], hosts[n % 11 % 6])
        for n, text in enumerate(texts)
    ]
    languages = model.languages

    def softmax(scores) -> dict[str, float]:
        weights = [math.exp(score - max(scores)) for score in scores]
        return {
            lang: weight / sum(weights)
            for lang, weight in zip(languages, weights, strict=True)
        }

    def get_host_keys(host: str) -> tuple:
        return host.split(".")[-1], host.split(".")[-2:], host

    log_likelihoods = model.read(pa.array([row[1] for row in rows]))[1].tolist()
    declared_tags = [row[2] if row[2] in (*languages, None) else "und" for row in rows]
    votes = {
        n: lang
        for n, scores in enumerate(log_likelihoods)
        for lang, prob in softmax(scores).items()
        if prob >= 0.99
    }

    def compute_metadata_prior(n: int, lang: str) -> float:
        other_votes = {row_id: vote for row_id, vote in votes.items() if row_id != n}
        prior = (list(other_votes.values()).count(lang) + 10 / len(languages)) / (
            len(other_votes) + 10
        )
        if (tld := get_host_keys(rows[n][3])[0]) in languages:
            prior = 0.6 * (tld == lang) + 0.4 * prior
        for level, key in enumerate(get_host_keys(rows[n][3])):
            group_votes = [
                vote
                for row_id, vote in other_votes.items()
                if get_host_keys(rows[row_id][3])[level] == key
            ]
            prior = (group_votes.count(lang) + 10 * prior) / (len(group_votes) + 10)
        observed_tags = [
            declared_tags[row_id]
            for row_id, vote in other_votes.items()
            if vote == lang and declared_tags[row_id]
        ]
        tag_prior = 0.8 * (declared_tags[n] == lang) + 0.2 / len(languages)
        tag_likelihood = (
            (observed_tags.count(declared_tags[n]) + 10 * tag_prior)
            / (len(observed_tags) + 10)
            if declared_tags[n]
            else 1
        )
        return (0.99 * prior + 0.01 / len(languages)) * tag_likelihood

    expected = []
    for n, scores in enumerate(log_likelihoods):
        posterior = softmax(
            [
                score + math.log(compute_metadata_prior(n, lang))
                for lang, score in zip(languages, scores, strict=True)
            ]
        )
        expected.append((n, *max(posterior.items(), key=lambda entry: entry[1])))
    result_df = identify_languages(
        spark.createDataFrame(
            rows, "id int, text string, declared string, host string"
        ),
        model,
    )
    assert_rows_equal(result_df.select("id", "language", "confidence"), expected)
    assert not result_df.where("language != text_language").isEmpty()


def test_identifies_held_out_texts_without_declared_language(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    unlabelled_df = docs_df.where("doc_id % 2 = 1").withColumn(
        "lang", lit(None).cast("string")
    )
    result_df = identify_document_languages(
        unlabelled_df, TrigramModel.fit(docs_df.where("doc_id % 2 = 0"))
    ).join(docs_df, "doc_id")
    is_correct = (col("language") == col("lang")) & col("kept")
    assert (
        result_df.where("n_chars >= 100").agg(avg(is_correct.cast("int"))).first()[0]
        >= 0.99
    )


def test_query_returns_one_row_per_document_and_page(spark, small_dir):
    results = queries.identified_languages(spark, small_dir).collect()
    docs = read_rows(small_dir)
    page_urls = {row["page_id"]: row["url"] for row in read_rows(small_dir, "pages")}
    assert len(results) == len(docs) + len(page_urls)
    assert {row["doc_id"] for row in docs if row["n_chars"] >= 100} <= {
        row.doc_id for row in results if row.kept
    }
    assert sum(
        f"/{row.language}/" in page_urls.get(row.page_id, "") for row in results
    ) >= 0.95 * len(page_urls)


def test_each_signal_resolves_ambiguous_text_without_overriding_unambiguous_text(
    spark, model
):
    host_languages = [
        ("www.haus.com", "de"),
        ("fr.haus.com", "fr"),
        ("www.home.com", "en"),
        ("a.maison.com", "fr"),
    ]
    german = prose(2, lang="de")
    cases = [
        ("http://one.com/", f'<html xml:lang="FR-ca"><p>{SHARED_WORDS}', "fr"),
        (
            "http://two.com/",
            f'<meta http-equiv="Content-Language" content="de"><p>{SHARED_WORDS}',
            "de",
        ),
        ("http://three.de:8080/", SHARED_WORDS, "de"),
        ("http://four.co.uk/", SHARED_WORDS, "en"),
        ("http://WWW.haus.com/x", SHARED_WORDS, "de"),
        ("http://fr.haus.com/x", SHARED_WORDS, "fr"),
        ("http://new.home.com/", SHARED_WORDS, "en"),
        (
            "http://www.haus.com/",
            f"<html lang=de><script>{prose(1, 900, 'de')}</script>{prose(1)}",
            "en",
        ),
        (
            "http://www.haus.com/",
            "<html lang=de>Этот текст написан на другом языке",
            "und",
        ),
        ("http://five.de/", "<html lang=de><p>zu ein</p>", "de"),
        ("http://five.de/", "<html lang=de><p>12 &nbsp;&euro; &#49;</p>", "und"),
        ("http://six.com/", f"<nav-bar>x</nav-bar><p>{german}", "de"),
        (
            "http://six.com/",
            f"<div><nav>x</div><p>{german}<nav>{prose(1, 900)}</nav>",
            "de",
        ),
        (
            "http://six.com/",
            "".join(f"&#{ord(character)};" for character in german),
            "de",
        ),
        ("http://six.com/", f"<p>1 < 2 {german} 3 > 2 &#{'9' * 5000};", "de"),
        (
            "http://six.com/",
            f"{'<nav><b>' * 50_000}<footer>{'<i> ' * 200_000}{german}",
            "de",
        ),
        (None, None, "und"),
        ("no address", "<!--" * 50_000, "und"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    rows += [
        (None, f"http://{host}/", prose(n, 40, lang))
        for host, lang in host_languages
        for n in range(30)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    result_df = (
        identify_page_languages(pages_df, model)
        .where("page_id IS NOT NULL")
        .select("page_id", "language")
    )
    assert_rows_equal(result_df, [(n, case[2]) for n, case in enumerate(cases)])


def test_keeps_only_requested_languages(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, prose(1), None),
            (2, prose(2, lang="de"), None),
            (3, SHARED_WORDS, None, "alone"),
        ],
    )
    result_df = identify_document_languages(docs_df, model, wanted=["de", "fr"])
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(1, False), (2, True), (3, False)]
    )


def test_model_is_robust_to_wrong_labels_and_many_spurious_tags(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_rows(medium_dir)
    ]
    english_texts = [
        text for _, text, lang, _ in docs if lang == "en" and len(text) > 400
    ]
    tags = [
        "it",
        "nl",
        "pt",
        "sv",
        "pl",
        *("q" + "".join(suffix) for suffix in product(ascii_lowercase, repeat=2)),
    ][:305]
    mislabelled = [
        (-1 - n, english_texts[n % len(english_texts)], tag, "web")
        for n, tag in enumerate(tags)
    ] * 2
    docs_df = make_documents_df(spark, docs + mislabelled)
    result_df = identify_document_languages(docs_df, TrigramModel.fit(docs_df)).where(
        "doc_id < 0"
    )
    assert_rows_equal(
        result_df.groupBy("text_language", "language", "kept").count(),
        [("en", "en", True, len(mislabelled))],
    )


def test_model_keeps_top_languages_and_breaks_ties_alphabetically(spark):
    rows = [
        (n, text, tag)
        for n, text, lang in TRAINING_ROWS
        if lang == "en"
        for tag in ("yy", "xx", "zz")
    ]
    tied_model = TrigramModel.fit(
        make_documents_df(spark, [*rows, *TRAINING_ROWS[:6]]), n_languages=2
    )
    assert tied_model.known_languages == ("xx", "yy")
    result_df = identify_document_languages(
        make_documents_df(spark, [(1, prose(1), None)]), tied_model
    )
    assert_rows_equal(
        result_df.select("language", "confidence", "kept"), [("xx", 0.5, False)]
    )


def test_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = identify_document_languages(docs_df, model)
    assert_rows_equal(result_df.select("doc_id"), docs_df.select("doc_id"))
    predictions = collect_rows(result_df.select("doc_id", "language", "kept"))
    assert {(n, "und", False) for n in (0, 1, 2, None)} | {
        (9, "en", True),
        (None, "en", True),
    } <= set(predictions)
    assert predictions.count((100, "en", True)) == 4


def test_empty_table_and_empty_model(spark):
    empty_model = TrigramModel.fit(make_documents_df(spark, []))
    assert identify_document_languages(
        make_documents_df(spark, []), empty_model
    ).isEmpty()
    result_df = identify_document_languages(
        make_documents_df(spark, [(1, prose(1))]), empty_model
    )
    assert_rows_equal(result_df.select("language", "kept"), [("und", False)])

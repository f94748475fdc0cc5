"""Bayesian language identification that combines a document's text, declared language and host.

    P(language | evidence)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from :mod:`corater.llm.trigram_model`. The other two factors are estimated from the input:
each row with a high-confidence text-only prediction votes for that language. Vote counts by declared language estimate
how reliable declarations are. Vote counts by host give the host prior, which is smoothed hierarchically: host towards
domain, domain towards suffix (TLD), and suffix towards the global prior, with extra weight on the main language of
the suffix's country.
"""

import html
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StructType

from corater.llm.batches import map_texts
from corater.llm.expressions import (
    extract_domain,
    extract_host,
    null_to_empty,
    extract_suffix,
)
from corater.llm.trigram_model import NOISE_SHARE, TrigramModel, language_code
from corater.operators.skew import skew_safe_join
from corater.sources.workspace import materialize

MIN_CONFIDENCE = 0.65

DECISIVE_CONFIDENCE = 0.99
# Smoothing pseudo-count: the number of votes at which a group's own data weighs as much as its parent's prior.
PRIOR_VOTES = 10.0
DECLARED_LANGUAGE_ACCURACY = 0.8
COUNTRY_SHARE = 0.6

# The main language for each country-code TLD.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ch": "de",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "sa": "ar",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# As in a browser, an unclosed comment, script or style extends to the end of the page. The contents of nav and footer
# elements are removed only if the element is closed.
_NON_CONTENT_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)[\s/>].*?(?:</\1\s*>|\z)"
    r"|<(nav|footer)[\s/>](?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
    r"|<[a-z/!?][^<>]*+>"
)
_CHARACTER_REFERENCE_PATTERN = re.compile(
    r"&(?:#[0-9]{1,16}|#[xX][0-9A-Fa-f]{1,16}|[A-Za-z][A-Za-z0-9]{1,31});?"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z_-]+)"""
_META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z_-]+)"""


def identify_page_languages(
    pages: DataFrame, model: TrigramModel, **options
) -> DataFrame:
    """Run :func:`identify_languages` on ``pages(page_id, url, html)``, using their visible text, markup and host."""
    markup = null_to_empty("html")
    declared_languages = (
        language_code(regexp_extract(markup, pattern, 1))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    evidence = pages.select(
        col("page_id").alias("id"),
        regexp_replace(markup, _NON_CONTENT_HTML_PATTERN, " ").alias("text"),
        coalesce(*declared_languages).alias("declared"),
        extract_host("url").alias("host"),
    )
    return identify_languages(
        evidence, model, escaped=True, **options
    ).withColumnRenamed("id", "page_id")


def identify_document_languages(
    docs: DataFrame, model: TrigramModel, **options
) -> DataFrame:
    """Run :func:`identify_languages` on ``docs(doc_id, text, lang, source)``.

    ``lang`` is used as the declared language and ``source`` as the host.
    """
    evidence = docs.select("doc_id", "text", "lang", "source").toDF(
        "id", "text", "declared", "host"
    )
    return identify_languages(evidence, model, **options).withColumnRenamed(
        "id", "doc_id"
    )


def identify_languages(
    evidence: DataFrame,
    model: TrigramModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    escaped: bool = False,
) -> DataFrame:
    """Return ``id, declared, text_language, language, confidence, kept`` for ``evidence(id, text, declared, host)``.

    ``language`` is the language with the highest posterior, and ``confidence`` is that posterior. ``text_language`` is
    the text-only prediction. Ties resolve to the first language code. A row is kept if its language is in ``wanted``
    (by default, all languages the model knows) with at least ``min_confidence``. A row's own vote is excluded from its
    priors and from the reliability estimate for its declared language. If ``escaped`` is set, HTML character references
    are decoded first.

    Any text with at least one letter is classified using all the evidence. Null texts and texts without letters are
    labeled ``und`` with confidence 0, texts that match no known language are also ``und``, and neither kind is kept.
    Very long texts are scored in full, using about 40 times their size in memory. A null declared language is ignored,
    and rows without a host share one prior. Duplicate rows and rows with null ids each produce an output row, other
    columns are ignored, and empty input produces no rows.
    """
    normalized_columns = {
        "declared": language_code("declared"),
        "host": null_to_empty("host"),
    }
    evidence = evidence.select("id", "text", *normalized_columns).withColumns(
        normalized_columns
    )
    score_fn = partial(_score_texts, model=model, escaped=escaped)
    scored = materialize(
        map_texts(
            evidence, score_fn, "has_letters boolean, fits array<double>, vote bigint"
        )
    )
    n_languages = len(model.languages)
    # A declared language unknown to the model maps to the last language index; null maps to an extra final row.
    declared_position = array_position(lit(list(model.languages)), col("declared"))
    scored = scored.withColumn(
        "claim",
        coalesce(pmod(declared_position - 1, lit(n_languages)), lit(n_languages)),
    )
    votes = np.zeros((n_languages + 1, n_languages))
    for declared_index, vote, count in (
        scored.where(col("vote") >= 0).groupBy("claim", "vote").count().collect()
    ):
        votes[declared_index, vote] = count

    prediction_schema = StructType.fromDDL(
        "declared string, text_language string, language string, confidence double"
    )
    predictions = skew_safe_join(
        scored, _count_votes_by_host(scored, n_languages), "host"
    ).mapInArrow(
        partial(_combine_evidence, languages=model.languages, votes=votes),
        StructType([scored.schema["id"], *prediction_schema]),
    )
    is_target_language = col("language").isin(
        list(model.known_languages if wanted is None else wanted)
    )
    return predictions.withColumn(
        "kept", is_target_language & (col("confidence") >= min_confidence)
    )


def _score_texts(texts: pa.Array, model: TrigramModel, escaped: bool) -> list:
    """Return whether each text has a letter, its log-likelihood per language, and its vote (-1 if it has none)."""
    if escaped:
        texts = pa.array(
            [
                _CHARACTER_REFERENCE_PATTERN.sub(_decode_character_reference, text)
                for text in texts.to_pylist()
            ],
            texts.type,
        )
    has_letters, log_likelihoods = model.read(texts)
    is_confident = (
        _softmax(log_likelihoods).max(axis=1) >= DECISIVE_CONFIDENCE
    ) & has_letters
    return [
        has_letters,
        list(log_likelihoods),
        np.where(is_confident, log_likelihoods.argmax(axis=1), -1),
    ]


def _decode_character_reference(reference: re.Match) -> str:
    """Decode an HTML character reference, replacing non-letters with spaces since they carry no language signal."""
    return "".join(
        character if character.isalpha() else " "
        for character in html.unescape(reference[0])
    )


def _count_votes_by_host(scored: DataFrame, n_languages: int) -> DataFrame:
    """Return per-language vote counts for each host at the host, domain and suffix levels."""
    host_vote_counts = array(*(count_if(col("vote") == i) for i in range(n_languages)))
    vote_totals = array(*(F.sum(col("host_votes")[i]) for i in range(n_languages)))
    hosts = scored.groupBy("host").agg(host_vote_counts.alias("host_votes"))
    hosts = result = materialize(
        hosts.withColumns(
            {"domain": extract_domain("host"), "suffix": extract_suffix("host")}
        )
    )
    for level in ("domain", "suffix"):
        result = skew_safe_join(
            result, hosts.groupBy(level).agg(vote_totals.alias(f"{level}_votes")), level
        )
    return result.drop("domain")


def _combine_evidence(
    batches: Iterable[pa.RecordBatch], languages: tuple[str, ...], votes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n = len(languages)
    language_codes = pa.array(languages)
    declared_prior = (
        DECLARED_LANGUAGE_ACCURACY * np.eye(n + 1, n)
        + (1 - DECLARED_LANGUAGE_ACCURACY) / n
    )
    for batch in batches:
        own_vote, declared_index = (
            batch["vote"].to_numpy()[:, None] == np.arange(n),
            batch["claim"].to_numpy(),
        )
        is_declared = declared_index[:, None] < n
        joint_counts, marginal_counts = (
            count - (own_vote & is_declared)
            for count in (votes[declared_index], votes[:-1].sum(axis=0))
        )
        declared_likelihood = np.where(
            is_declared,
            (joint_counts + PRIOR_VOTES * declared_prior[declared_index])
            / (marginal_counts + PRIOR_VOTES),
            1.0,
        )

        country_languages = np.array(
            [
                COUNTRY_LANGUAGES.get(suffix, "")
                for suffix in batch["suffix"].to_pylist()
            ],
            str,
        )
        country_weights = COUNTRY_SHARE * (
            country_languages[:, None] == np.array(languages)
        )
        prior = _dirichlet_smooth(votes.sum(axis=0) - own_vote, np.full(n, 1 / n))
        prior = (
            country_weights + (1 - country_weights.sum(axis=1, keepdims=True)) * prior
        )
        for level in ("suffix", "domain", "host"):
            prior = _dirichlet_smooth(
                batch[f"{level}_votes"].flatten().to_numpy().reshape(-1, n) - own_vote,
                prior,
            )
        # Mix in a uniform prior so that strong text evidence can override even a large monolingual host.
        prior = (1 - NOISE_SHARE) * prior + NOISE_SHARE / n

        log_likelihoods = batch["fits"].flatten().to_numpy().reshape(-1, n)
        posterior = _softmax(log_likelihoods + np.log(prior * declared_likelihood))
        has_letters = batch["has_letters"].to_numpy(zero_copy_only=False)
        text_prediction, final_prediction = (
            np.where(has_letters, scores.argmax(axis=1), n - 1)
            for scores in (log_likelihoods, posterior)
        )
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch["id"],
                "declared": batch["declared"],
                "text_language": language_codes.take(text_prediction),
                "language": language_codes.take(final_prediction),
                "confidence": posterior.max(axis=1) * has_letters,
            }
        )


def _dirichlet_smooth(votes: np.ndarray, prior_mean: np.ndarray) -> np.ndarray:
    """Return the Dirichlet posterior mean, given the vote counts and a prior with mean ``prior_mean``."""
    return (votes + PRIOR_VOTES * prior_mean) / (
        votes.sum(axis=1, keepdims=True) + PRIOR_VOTES
    )


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)

"""License text detection by diagonal voting, using only built-in DataFrame functions.

Each word n-gram in a document is hashed and joined to an index of template n-grams. A hit votes for its diagonal
(document position minus template position), so a quoted template appears as one diagonal with many votes.
Insertions and deletions shift later hits to nearby diagonals, which are merged into a band. The hits in each band
are then verified by counting the words that match in order (based on Wilbur and Lipman, PNAS 1983).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from corater.llm.expressions import lower_ascii, null_to_empty
from corater.llm.license_templates import TEMPLATES, Template
from corater.sources.workspace import materialize

NGRAM_SIZE = 3
MAX_SHIFT = 6
# The template index is broadcast and takes about 100 bytes per word.
MAX_TEMPLATE_WORDS = 500_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Find license matches and return ``doc_id, n_words, spans`` for each row of ``docs(doc_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared after ASCII lowercasing. Each span has
    ``start`` and ``end`` (zero-based word offsets, end exclusive), its ``template`` index, its ``label`` and its
    ``score``: the number of words matched in order, divided by the template or span length, whichever is greater.
    Among overlapping spans, the one with the most matched words is flagged ``best``; ties are broken by higher score
    and then by template order. Diagonals up to ``max_shift`` apart are merged, except for exact-match templates.

    Text that is null or has no words yields no spans. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows. A very long text needs about 40x its size in heap memory.
    """
    template_index, ngram_sizes = _index_templates(
        docs.sparkSession, templates, ngram_size
    )
    tokenized = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        _words("text").alias("words"),
    )
    ngrams = _explode_ngrams(
        tokenized.withColumn("n_words", size("words")), ngram_sizes
    )
    # Keep the first n-gram of each document even without a hit, so the input is scanned only once.
    is_first_ngram = (zeroifnull("position") == 0) & (col("k") == ngram_sizes[0])
    text_matches = _ngram_text(ngram_sizes) == col("spelling")
    hits = materialize(
        ngrams.join(
            broadcast(template_index),
            (col("hash") == col("template_hash")) & text_matches,
            "left",
        )
        .where(is_first_ngram | col("template").isNotNull())
        .select("row", "doc_id", "n_words", "position", "template", "template_position")
    )
    spans = _verify_candidate_bands(
        _find_candidate_bands(
            hits.where(col("template").isNotNull()).repartition("row"), max_shift
        )
    )
    span_struct = struct(
        "start",
        "end",
        col("template.number").alias("template"),
        "template.label",
        "score",
        "best",
    )
    spans_by_row = (
        _flag_best_spans(spans)
        .groupBy("row")
        .agg(sort_array(collect_list(span_struct)).alias("spans"))
    )
    return (
        hits.select("row", "doc_id", "n_words")
        .distinct()
        .join(spans_by_row, "row", "left")
        .select(
            "doc_id",
            col("n_words").cast("bigint"),
            coalesce("spans", array()).alias("spans"),
        )
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower_ascii(null_to_empty(text_col)), lit(_WORD_PATTERN), 0
    )


def _explode_ngrams(df: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one ``position, gram, k, hash`` row per position and n-gram size.

    Rows without words are kept, with null ``position`` and ``gram``.
    """
    shifted_words = (
        F.slice("words", i + 1, size("words")).alias(f"word{i}")
        for i in range(max(ngram_sizes))
    )
    hashes = ((lit(k), xxhash64(lit(k), *_ngram_word_columns(k))) for k in ngram_sizes)
    other_cols = df.drop("words").columns
    return df.select(
        *other_cols,
        posexplode_outer(arrays_zip(*shifted_words)).alias("position", "gram"),
    ).select(
        "*",
        stack(lit(len(ngram_sizes)), *(expr for pair in hashes for expr in pair)).alias(
            "k", "hash"
        ),
    )


def _ngram_word_columns(k: int) -> list[Column]:
    return [col(f"gram.word{i}") for i in range(k)]


def _ngram_text(ngram_sizes: Sequence[int]) -> Column:
    return coalesce(
        *(
            when(col("k") == k, concat_ws(" ", *_ngram_word_columns(k)))
            for k in ngram_sizes
        )
    )


def _index_templates(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the template n-gram index and the n-gram sizes in use.

    A template shorter than ``ngram_size`` is indexed as a single n-gram.
    """
    rows = (
        struct(lit(template_id), lit(label), lit(text), lit(float(min_score)))
        for template_id, (label, text, min_score) in enumerate(templates)
    )
    template_array = array(*rows).cast(
        "array<struct<number: int, label: string, text: string, min_score: double>>"
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(inline(template_array))
        .withColumn("words", _words("text"))
    )
    lengths = [length for (length,) in templates_df.select(size("words")).collect()]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Give templates of at least one word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    ngram_sizes = sorted({min(length, ngram_size) for length in lengths})
    k = least(size("words"), lit(ngram_size))
    template = struct(
        "number", "label", "min_score", size("words").alias("length"), k.alias("k")
    )
    template_index = (
        _explode_ngrams(
            templates_df.select(template.alias("template"), "words"), ngram_sizes
        )
        .where(
            (col("k") == col("template.k"))
            & (col("position") + col("k") <= col("template.length"))
        )
        .select(
            "template",
            col("position").alias("template_position"),
            col("hash").alias("template_hash"),
            _ngram_text(ngram_sizes).alias("spelling"),
        )
    )
    return template_index, ngram_sizes


def _find_candidate_bands(hits: DataFrame, max_shift: int) -> DataFrame:
    """Return ``row, template, hits`` for each band of nearby diagonals with enough votes to reach ``min_score``."""
    hit = struct("position", "template_position")
    diagonals = hits.groupBy(
        "row",
        "template",
        (col("position") - col("template_position")).alias("diagonal"),
    ).agg(count("*").alias("votes"), collect_list(hit).alias("hits"))
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    max_gap = when(col("template.min_score") < 1, max_shift).otherwise(0)
    return (
        diagonals.withColumn(
            "apart", col("diagonal") - lag("diagonal").over(diagonal_window) > max_gap
        )
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy("row", "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            sort_array(flatten(collect_list("hits"))).alias("hits"),
        )
        .where(
            col("votes") * col("template.k")
            >= col("template.min_score") * col("template.length")
        )
    )


def _verify_candidate_bands(bands: DataFrame) -> DataFrame:
    """Score each band by the words that match the template in order, and keep those that reach ``min_score``."""
    k = col("template.k")
    first_hit = col("hits")[0]

    def make_state(end: Column, template_end: Column, n_matched: Column) -> Column:
        return struct(
            end.alias("end"),
            template_end.alias("template_end"),
            n_matched.alias("n_matched"),
        )

    def extend_match(acc: Column, hit: Column) -> Column:
        end = hit["position"] + k
        template_end = hit["template_position"] + k
        n_new_words = least(k, end - acc["end"], template_end - acc["template_end"])
        return when(
            n_new_words > 0,
            make_state(end, template_end, acc["n_matched"] + n_new_words),
        ).otherwise(acc)

    alignment = aggregate(
        "hits",
        make_state(first_hit["position"], first_hit["template_position"], lit(0)),
        extend_match,
    )
    return (
        bands.select(
            "row",
            "template",
            first_hit["position"].alias("start"),
            inline(array(alignment)),
        )
        .withColumn(
            "score",
            col("n_matched") / greatest("template.length", col("end") - col("start")),
        )
        .where(col("score") >= col("template.min_score"))
    )


def _flag_best_spans(spans: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("row").orderBy(
        "start", "end", "template.number"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("row", "passage").orderBy(
        desc("n_matched"), desc("score"), "template.number", "start"
    )
    return (
        spans.withColumn("apart", col("start") >= prev_max_end)
        .withColumn("passage", count_if("apart").over(position_window))
        .withColumn("best", row_number().over(rank_window) == 1)
    )

"""Report queries that each run one corpus operator, with production settings, on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from corater.llm import (
    language_id,
    licenses,
    mixing,
    packing,
    personal_data,
    quality,
    simhash,
)
from corater.llm.byte_pairs import BytePairCodec
from corater.llm.clustering import Centroids, with_inertia
from corater.llm.exact_dedup import ExactDeduplicator
from corater.llm.language_model import LanguageModel
from corater.llm.license_templates import BASE_PHRASES
from corater.llm.tables import table_exists, read_table, get_table_path
from corater.llm.trigram_model import TrigramModel
from corater.llm.url_filter import ALLOW, BLOCK, UrlClassifier, filter_urls
from corater.llm.url_labels import label_urls

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus, and with its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    docs = read_table(spark, data_dir, "documents")
    model = TrigramModel.fit(docs)
    page_languages_df = language_id.identify_page_languages(
        read_table(spark, data_dir, "pages"), model
    )
    return language_id.identify_document_languages(docs, model).unionByName(
        page_languages_df, allowMissingColumns=True
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    groups_df = (
        ExactDeduplicator(spark, get_table_path(data_dir, "documents"))
        .update()
        .result()
    )
    return groups_df.drop("place").withColumnRenamed("digest", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the hard rules and the isolation forest."""
    scored_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score", "threshold"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the tree classifier.

    The classifier is trained on the ``url_labels`` table, if present, and on labels derived from rules and hostnames.
    """
    pages = read_table(spark, data_dir, "pages")
    reviewed_labels = (
        read_table(spark, data_dir, "url_labels")
        if table_exists(spark, data_dir, "url_labels")
        else None
    )
    return filter_urls(
        pages,
        URL_RULES,
        UrlClassifier.fit(label_urls(pages, URL_RULES, reviewed_labels)),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the three most common licenses, and the labels of all licenses detected."""

    def is_base(span: Column) -> Column:
        return span["template"] < len(BASE_PHRASES)

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", is_base)
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["start"]).cast("bigint").alias("first_word"),
        array_max(base_spans["start"]).cast("bigint").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(
            F.filter("spans", lambda span: is_base(span) | span["best"])
        ).alias("labels"),
        zeroifnull(array_max("spans.score")).alias("score"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII matches, plus all spans, including obfuscated ones."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_matches, personal_data.PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 1.5x the corpus size."""
    mix_df = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    sampled_words = col("copies") * col("size")
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces_df = packing.explode_pieces(
        packing.pack_sequences(read_table(spark, data_dir, "documents"))
    )
    return pieces_df.drop("row_id", "ids")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and distance, the per-cluster and total inertia, and a digest of its centroid."""
    vectors = read_table(spark, data_dir, "embeddings")
    centroids = Centroids.fit(vectors)
    digests = array(
        *(sha2(lit(",".join(map(str, point))), 256) for point in centroids.points)
    )
    digest = get(digests.cast("array<string>"), "cluster")
    return with_inertia(centroids.assign(vectors)).withColumn("centroid_sha256", digest)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec.load()
    encoded_df = codec.encode(read_table(spark, data_dir, "documents")).withColumn(
        "ids_sha256", sha2("ids", 256)
    )
    return codec.decode(encoded_df).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )

"""Text scoring with a log-bilinear language model trained on the corpus itself.

Every word in the training data has its own count, which acts as its bias. The most frequent words also have
dedicated embeddings; rarer words share the embeddings of their suffix bucket. The counts grow with the corpus and
stay in a distributed table, while the network weights have a fixed size and can be sent to every task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from corater.llm.batches import (
    EncodedWords,
    get_utf8_buffers,
    encode_words,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    sum_segments,
    iter_text_chunks,
)
from corater.llm.log_bilinear import LogBilinear
from corater.sources.workspace import materialize

END_TOKEN = ""
SMOOTHING = 0.5
N_SUFFIX_BUCKETS = 509

_CHUNK_BYTES = 4 * 1024**2
_TOKENS_PER_MATMUL = 4096
_SLOT_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and distributed training settings.

    Training runs one epoch, split into ``n_phases`` phases. In each phase, tasks train model replicas on shards of
    about ``shard_tokens`` tokens, and the replicas are averaged. The top ``own_vectors`` words get dedicated
    embeddings of dimension ``width``; the normaliser table grows quadratically with ``own_vectors``. Counts for the
    top ``listed_words`` words are sent to every task and the rest are joined; this cutoff does not affect scores.
    """

    own_vectors: int = 2048
    width: int = 16
    n_phases: int = 4
    shard_tokens: int = 1_000_000
    listed_words: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent tokens and their counts, in descending order of frequency."""

    words: pa.Array
    counts: np.ndarray
    own_vectors: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding slot and count of each distinct word. Out-of-vocabulary (OOV) words have count 0."""
        word_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        ranks = np.flatnonzero(word_indices >= 0)
        slots = _hash_suffixes(words)
        counts = np.zeros(len(words), np.int64)
        counts[word_indices[ranks]] = self.counts[ranks]
        ranks = ranks[ranks < self.own_vectors]
        slots[word_indices[ranks]] = N_SUFFIX_BUCKETS + ranks
        return slots.astype(_SLOT_TYPE), counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. Texts are tokenized into ASCII-lowercased words followed by one end token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: _Vocabulary
    mass: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on every token of ``docs(doc_id, text)``. The result is independent of row order and partitioning.

        Null text is treated as empty, duplicate rows are each counted, and empty input yields a uniform model.
        """
        docs = docs.select("doc_id", "text")
        counts = materialize(
            map_batches(
                docs.select("text"),
                _count_tokens,
                "word string, ending bigint, n bigint",
            )
            .groupBy("word", "ending")
            .agg(F.sum("n").alias("n"))
        )
        suffix_stats = (
            counts.groupBy("ending")
            .agg(F.sum("n").alias("n"), count("*").alias("n_distinct"))
            .collect()
        )
        words, frequencies = _get_top_words(
            counts, max(config.listed_words, config.own_vectors)
        ).columns
        lexicon = _Vocabulary(
            words.combine_chunks().cast(pa.string()),
            frequencies.to_numpy(),
            config.own_vectors,
        )

        # Reserve probability mass for one unseen word in each suffix bucket.
        suffix_mass = np.full(N_SUFFIX_BUCKETS, SMOOTHING)
        for bucket, n, n_distinct in suffix_stats:
            suffix_mass[bucket] += n + SMOOTHING * n_distinct
        top_word_mass = lexicon.counts[: config.own_vectors] + SMOOTHING
        np.subtract.at(
            suffix_mass,
            _hash_suffixes(lexicon.words[: config.own_vectors]),
            top_word_mass,
        )
        mass = np.concatenate([suffix_mass, top_word_mass])

        n_tokens = sum(row.n for row in suffix_stats)
        network = _train(docs, lexicon, mass, n_tokens, config)
        return cls(
            counts.drop("ending"),
            n_tokens,
            sum(row.n_distinct for row in suffix_stats),
            lexicon,
            mass,
            network,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row of ``docs(doc_id, text)``.

        ``score`` is the model's log10 probability of the whole text. For any context, the probabilities of all
        training tokens plus one unseen word per suffix bucket sum to 1. ``base_score`` is the log10 probability under
        a unigram model with the same smoothing and a single unseen word. ``n_known`` counts tokens seen in training.

        Text that is null or has no words is scored as just the end token. Duplicate rows and null ids are preserved,
        other columns are ignored, and empty input returns no rows. A very long text needs about 20x its size in memory.
        """
        normalisers = self.network.log_normalisers(self.mass)
        score_fn = partial(
            _score_texts,
            lexicon=self.lexicon,
            network=self.network,
            normalisers=normalisers,
        )
        partial_scores = map_texts(
            docs.select("doc_id", "text"),
            score_fn,
            "n_tokens bigint, by_context double, by_count double, unlisted array<struct<word: string, times: bigint>>",
            _CHUNK_BYTES,
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        oov_scores = (
            partial_scores.select("row", inline("unlisted"))
            .join(self.counts, "word", "left")
            .groupBy("row")
            .agg(
                F.sum(when(col("n").isNull(), col("times"))).alias("n_unknown"),
                F.sum(col("times") * log10(zeroifnull("n") + SMOOTHING)).alias(
                    "by_rare_count"
                ),
            )
        )
        count_score = col("by_count") + zeroifnull("by_rare_count")
        log_total_mass = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return (
            partial_scores.join(oov_scores, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
                (count_score - col("n_tokens") * log_total_mass).alias("base_score"),
                (count_score + col("by_context")).alias("score"),
            )
            .withColumn("perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens")))
        )


def _get_top_words(counts: DataFrame, n_words: int) -> pa.Table:
    """Return the most frequent words, breaking ties by word.

    Prefiltering with a count histogram avoids having every task send its own top ``n_words``.
    """
    count_bin = floor(16 * log2("n"))
    histogram = dict(sorted(counts.groupBy(count_bin).count().collect(), reverse=True))
    running_totals = zip(histogram, accumulate(histogram.values()), strict=True)
    min_bin = next((bin_id for bin_id, total in running_totals if total >= n_words), 0)
    return (
        counts.where(count_bin >= min_bin)
        .orderBy(desc("n"), "word")
        .limit(n_words)
        .select("word", "n")
        .toArrow()
    )


def _train(
    docs: DataFrame,
    lexicon: _Vocabulary,
    mass: np.ndarray,
    n_tokens: int,
    config: TrainingConfig,
) -> LogBilinear:
    n_shards = config.n_phases * max(
        1, math.ceil(n_tokens / config.n_phases / config.shard_tokens)
    )
    encoded = _build_training_rows(docs, lexicon, config).withColumn(
        "shard", pmod("draw", lit(n_shards))
    )
    network = LogBilinear.untrained(len(mass), config.width, config.seed)
    for phase in range(config.n_phases):
        shards = encoded.where(col("shard") % config.n_phases == phase)
        network = _train_and_average(shards, network, mass, config.seed)
    return network


def _build_training_rows(
    docs: DataFrame, lexicon: _Vocabulary, config: TrainingConfig
) -> DataFrame:
    """Return materialized ``draw, slots, n`` rows: each text's sharding hash, encoded tokens and row count.

    Duplicate rows hash to the same shard and are aggregated there. They are pre-aggregated here only if one row's
    duplicates would exceed the shard size, since that costs an extra shuffle. The model is the same either way.
    """
    encoded = materialize(
        map_texts(
            docs, partial(_encode_texts, lexicon=lexicon), "slots binary", _CHUNK_BYTES
        ).select(
            xxhash64(lit(config.seed), "doc_id", "slots").alias("draw"),
            "slots",
            length("slots").alias("n_bytes"),
        )
    )
    duplicate_tokens = (col("count") - 1) * col("n_bytes") / _SLOT_TYPE.itemsize
    if (
        encoded.groupBy("draw", "n_bytes")
        .count()
        .where(duplicate_tokens > config.shard_tokens)
        .isEmpty()
    ):
        return encoded.select("draw", "slots", lit(1).alias("n"))
    return materialize(encoded.groupBy("draw", "slots").agg(count("*").alias("n")))


def _train_and_average(
    shards: DataFrame, network: LogBilinear, mass: np.ndarray, seed: int
) -> LogBilinear:
    def train_shard(shard: pa.Table) -> pa.Table:
        texts = (
            shard.group_by(["draw", "slots"], use_threads=False)
            .aggregate([("n", "sum")])
            .sort_by("draw")
        )
        data, offsets = get_utf8_buffers(
            texts["slots"].combine_chunks().cast(pa.binary())
        )
        slots = data.view(_SLOT_TYPE)
        offsets = offsets // _SLOT_TYPE.itemsize
        counts = np.repeat(
            texts["n_sum"].to_numpy().astype(np.float32), np.diff(offsets)
        )
        contexts = network.contexts_of(slots, offsets)
        weights = network.trained(
            contexts, slots, counts, mass, [seed, shard["shard"][0].as_py()]
        ).weights
        return pa.table(
            {"n_tokens": [int(counts.sum(dtype=np.float64))], "weights": [weights]}
        )

    averaged = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "n_tokens bigint, weights array<float>")
        .select("n_tokens", posexplode("weights").alias("index", "weight"))
        .groupBy("index")
        .agg(
            (
                F.sum(col("weight").cast("double") * col("n_tokens"))
                / F.sum("n_tokens")
            ).alias("weight")
        )
        .toArrow()
    )
    return (
        network.with_weights(averaged.sort_by("index")["weight"].to_numpy())
        if len(averaged)
        else network
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    words, codes, offsets = encode_words(pc.ascii_lower(texts))
    codes_with_eos = np.insert(codes, offsets[1:], len(words))
    return EncodedWords(
        pa.concat_arrays([words, pa.array([END_TOKEN])]),
        codes_with_eos,
        offsets + np.arange(len(offsets)),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix bucket."""
    data, offsets = get_utf8_buffers(words)
    padded = np.append(data, [0, 0])
    ends = offsets[1:]
    lengths = np.diff(offsets)
    return (
        padded[ends - 2] * 256 * (lengths > 1) + padded[ends - 1] * (lengths > 0)
    ) % N_SUFFIX_BUCKETS


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_chunks(batches, 2 * _CHUNK_BYTES):
        words, codes, _ = _tokenize(texts)
        yield pa.RecordBatch.from_arrays(
            [words, _hash_suffixes(words), np.bincount(codes)], ["word", "ending", "n"]
        )


def _encode_texts(texts: pa.Array, lexicon: _Vocabulary) -> list[list[bytes]]:
    words, codes, offsets = _tokenize(texts)
    slots = lexicon.look_up(words)[0][codes]
    return [[text_slots.tobytes() for text_slots in np.split(slots, offsets[1:-1])]]


def _score_texts(
    texts: pa.Array, lexicon: _Vocabulary, network: LogBilinear, normalisers: np.ndarray
) -> list:
    words, codes, offsets = _tokenize(texts)
    word_slots, word_counts = lexicon.look_up(words)
    slots = word_slots[codes]
    contexts = network.contexts_of(slots, offsets)
    context_scores = -normalisers[contexts[:, 0], contexts[:, 1]]
    for start in range(0, len(slots), _TOKENS_PER_MATMUL):
        chunk = slice(start, start + _TOKENS_PER_MATMUL)
        context_scores[chunk] += network.energies(contexts[chunk], slots[chunk])
    count_scores = np.log10(word_counts + SMOOTHING) * (word_counts > 0)
    is_oov = (word_counts == 0)[codes]
    oov_keys, oov_counts = np.unique(
        offsets_to_segment_ids(offsets)[is_oov].astype(np.int64) << 32 | codes[is_oov],
        return_counts=True,
    )
    oov_words = pa.StructArray.from_arrays(
        [words.take(oov_keys % 2**32), oov_counts], ["word", "times"]
    )
    return [
        np.diff(offsets),
        sum_segments(context_scores, offsets, np.float64) / math.log(10),
        sum_segments(count_scores[codes], offsets, np.float64),
        pa.ListArray.from_arrays(
            (oov_keys >> 32).searchsorted(np.arange(len(offsets))), oov_words
        ),
    ]

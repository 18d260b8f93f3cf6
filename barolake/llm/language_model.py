"""Score documents with a log-bilinear language model trained on the corpus itself.

The model predicts symbols. The most frequent words each have a dedicated symbol. Every other word
maps to a class, within which its probability is proportional to its smoothed count. The
probabilities therefore cover the full vocabulary, which stays in a Spark table regardless of size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm.batches import (
    Columns,
    apply_text_udf,
    counts_to_offsets,
    broadcast,
    get_byte_offsets,
    concat_bytes,
    map_slices,
)
from barolake.llm.corpus import select_document_texts
from barolake.llm.log_bilinear import LogBilinear
from barolake.llm.words import Words, mix64
from barolake.scratch import store, temporary_tables

SMOOTHING = 0.1

# Words are never empty, so the empty string is a safe end-of-sequence (EOS) token.
_EOS_TOKEN = ""
# Model averaging points within an epoch, in sixteenths of the documents. Early rounds are short so
# that embedding dimensions are aligned across tasks before the longer rounds.
_AVERAGING_SCHEDULE = (0, 1, 4, 16)
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_symbols double, rare array<string>"


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for the symbols (``n_words`` and ``n_classes``), embeddings and training.

    Counts for up to ``n_broadcast_words`` words are broadcast to every task. Counts for rarer words
    are looked up with a join.
    """

    n_words: int = 256
    n_classes: int = 256
    n_context: int = 3
    n_dimensions: int = 16
    n_epochs: int = 1
    n_broadcast_words: int = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """The EOS token followed by the most frequent words, with their training counts."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    n_own_symbols: int
    n_classes: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank (-1 if out of vocabulary) and symbol."""
        keys = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ranks = np.fromiter(map(self.ranks.get, keys, repeat(-1)), np.int64, len(keys))
        # A word's first two bytes are a good indicator of its script and language.
        data = np.frombuffer(concat_bytes(words) + b"\0\0", np.uint8)
        offsets = get_byte_offsets(words)
        first_byte = data[offsets[:-1]]
        second_byte = data[offsets[:-1] + 1] * (np.diff(offsets) > 1)
        classes = (
            mix64(first_byte.astype(np.uint64) << 8 | second_byte) % self.n_classes
        )
        has_own_symbol = (ranks >= 0) & (ranks < self.n_own_symbols)
        return ranks, np.where(
            has_own_symbol, ranks, self.n_own_symbols + classes.astype(np.int64)
        )


def score_documents(
    docs: DataFrame, held_out: Column, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on documents not matching ``held_out`` (a predicate on ``doc_id``), then score all.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and the text's log10 probability under both a unigram model with additive ``SMOOTHING``
    (``base_score``) and the trained model (``score``). Each task trains on its own partition, so
    ``score`` depends slightly on partitioning.

    Null or empty text yields only the EOS token, and texts are never truncated. Word frequency ties
    are broken by byte order. Rows with a null id are dropped, and duplicate ids resolve to the
    lexicographically greatest text. Other columns are ignored. Without training data, all symbols
    are equally likely. Empty input produces no rows.
    """
    texts = select_document_texts(docs).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    train_texts = texts.filter(~F.col("held_out")).drop("held_out")
    with temporary_tables() as materialize:
        counts = materialize(_count_tokens(train_texts)).rows
        vocabulary = broadcast(docs.sparkSession, _build_vocabulary(counts, config))
        n_tokens, n_distinct = _compute_symbol_totals(counts, vocabulary)
        smoothed_counts = _smooth_counts(n_tokens, n_distinct, vocabulary.value)
        model = _train(
            train_texts, vocabulary, smoothed_counts / smoothed_counts.sum(), config
        )

        partial_scores = _compute_partial_scores(
            broadcast(docs.sparkSession, model), vocabulary, smoothed_counts
        )
        scored = materialize(
            texts.withColumn("parts", partial_scores).select(
                "doc_id", "held_out", "parts.*"
            )
        )
        n_train_tokens = int(n_tokens.sum())
        log_total = float(np.log10(n_train_tokens + SMOOTHING * (n_distinct.sum() + 1)))
        result = _add_rare_word_scores(scored.rows, counts).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
            (F.col("log_counts") + F.col("log_symbols")).alias("score"),
        )
        return store(result).rows


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(texts)
    return replace(
        words,
        distinct=pa.concat_arrays(
            [words.distinct, pa.array([_EOS_TOKEN], words.distinct.type)]
        ),
        ids=np.insert(words.ids, words.bounds[1:], len(words.distinct)),
        bounds=words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = _tokenize(batch["text"])
            yield {
                "word": tokens.distinct.view(pa.large_string()),
                "n": np.bincount(tokens.ids),
            }

    partial_counts = map_slices(
        texts.select("text"), count_tokens, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_vocabulary(counts: DataFrame, config: ModelConfig) -> Vocabulary:
    """Build the vocabulary using the lowest frequency cutoff that fits the broadcast limit."""
    max_words = config.n_broadcast_words
    histogram = (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(max_words).toArrow()
    )
    valid_cutoffs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    is_frequent = (
        F.col("n") >= int(valid_cutoffs[-1]) if len(valid_cutoffs) else F.lit(False)
    )
    entries = counts.filter(is_frequent | (F.col("word") == _EOS_TOKEN)).toArrow()

    is_eos = pc.equal(entries["word"], _EOS_TOKEN)
    ranked_words = entries.filter(pc.invert(is_eos)).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    ranks = {
        word.encode(): rank
        for rank, word in enumerate([_EOS_TOKEN, *ranked_words["word"].to_pylist()])
    }
    counts_by_rank = np.append(
        entries.filter(is_eos)["n"].to_numpy().sum(), ranked_words["n"].to_numpy()
    )
    return Vocabulary(
        ranks, counts_by_rank, min(config.n_words, len(ranks)), config.n_classes
    )


def _compute_symbol_totals(counts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Return the training token count and distinct word count for each symbol."""

    def look_up_symbols(words: pa.Array) -> np.ndarray:
        return vocabulary.value.look_up(words)[1]

    symbols = counts.withColumn(
        "symbol", apply_text_udf(look_up_symbols, F.col("word"), "bigint")
    )
    totals = np.zeros(
        (2, vocabulary.value.n_own_symbols + vocabulary.value.n_classes), np.int64
    )
    for symbol, *symbol_totals in (
        symbols.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[:, symbol] = symbol_totals
    return totals


def _smooth_counts(
    n_tokens: np.ndarray, n_distinct: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return smoothed counts per symbol, reserving mass for one unseen word in each class."""
    is_class = np.arange(len(n_tokens)) >= vocabulary.n_own_symbols
    return n_tokens + SMOOTHING * np.where(is_class, n_distinct + 1, 1)


def _train(
    texts: DataFrame, vocabulary: Broadcast, unigram: np.ndarray, config: ModelConfig
) -> LogBilinear:
    model = LogBilinear.untrained(unigram, config.n_context, config.n_dimensions)
    for epoch in range(config.n_epochs):
        bucket = F.pmod(
            F.xxhash64("doc_id", F.lit(epoch)), F.lit(_AVERAGING_SCHEDULE[-1])
        )
        for start, end in pairwise(_AVERAGING_SCHEDULE):
            round_texts = texts.filter(bucket.between(start, end - 1))
            model = _train_and_average(round_texts, vocabulary, model)
    return model


def _train_and_average(
    texts: DataFrame, vocabulary: Broadcast, model: LogBilinear
) -> LogBilinear:
    """Train a model copy on each partition and average the parameters, weighted by token count."""
    initial_model = broadcast(texts.sparkSession, model)
    param_cols = [f"x{i}" for i in range(model.parameters.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = LogBilinear(
            initial_model.value.parameters, initial_model.value.unigram
        )
        n_tokens = 0
        for batch in batches:
            tokens = _tokenize(batch["text"])
            symbols = vocabulary.value.look_up(tokens.distinct)[1][tokens.ids]
            local_model.learn(
                symbols, np.random.default_rng(abs(batch["doc_id"][0].as_py()))
            )
            n_tokens += len(symbols)
        if n_tokens:
            row_indices = np.arange(len(local_model.parameters))
            yield {
                "row": row_indices,
                "n": np.full_like(row_indices, n_tokens),
                **dict(zip(param_cols, local_model.parameters.T)),
            }

    schema = ", ".join(
        ["row int", "n bigint", *(f"{name} double" for name in param_cols)]
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
        for name in param_cols
    ]
    averaged = (
        map_slices(texts, train_partition, schema)
        .groupBy("row")
        .agg(*weighted_means)
        .toArrow()
    )
    if not len(averaged):
        return model
    parameters = np.column_stack(averaged.sort_by("row").select(param_cols).columns)
    return LogBilinear(parameters, model.unigram)


def _compute_partial_scores(
    model: Broadcast, vocabulary: Broadcast, smoothed_counts: np.ndarray
) -> Column:
    """Return each text's partial score sums and the ``rare`` words whose counts require a join."""

    def score_texts(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        ranks, symbols = vocabulary.value.look_up(tokens.distinct)
        counts = vocabulary.value.counts[ranks]
        is_rare = ranks < 0
        symbols = symbols[tokens.ids]
        is_rare_token = is_rare[tokens.ids]
        log_symbols = (
            model.value.log_probabilities(symbols) - np.log(smoothed_counts)[symbols]
        )
        log_counts = np.where(is_rare, 0, np.log10(counts + SMOOTHING))
        rare_words = tokens.distinct.take(tokens.ids[is_rare_token]).view(
            pa.large_string()
        )
        return {
            "n_tokens": tokens.counts(),
            "n_known": tokens.sum_per_text((~is_rare & (counts > 0))[tokens.ids]),
            "log_counts": tokens.sum_per_text(log_counts[tokens.ids]),
            "log_symbols": tokens.sum_per_text(log_symbols) / np.log(10),
            "rare": pa.ListArray.from_arrays(
                counts_to_offsets(tokens.sum_per_text(is_rare_token)), rare_words
            ),
        }

    return apply_text_udf(score_texts, F.col("text"), _PARTIAL_SCORES_SCHEMA)


def _add_rare_word_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    rare_counts = scored.select("doc_id", F.explode("rare").alias("word")).join(
        counts, "word", "left"
    )
    rare_scores = rare_counts.select(
        "doc_id",
        F.col("n").isNotNull().cast("bigint").alias("n_known"),
        F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING).alias("log_counts"),
    )
    sums = [
        F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "log_symbols")
    ]
    combined = scored.drop("rare").unionByName(rare_scores, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), *sums)

"""Score texts with a weighted k-nearest-neighbours classifier in a latent semantic space.

Each text is a bag of three kinds of terms: words, word shapes (case, digits, punctuation and
length) and distances between repeated words. The terms are weighted by TF-IDF and projected onto
the leading singular vectors of the labelled examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.llm.batches import (
    apply_text_udf,
    broadcast,
    get_byte_offsets,
    split_bytes,
    concat_bytes,
)
from barolake.llm.corpus import select_document_texts
from barolake.llm.words import Words, mix64

_WORD_TERMS = 512
_SHAPE_TERMS = 480
_RECURRENCE_TERMS = 32
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS
# Map digits to "0", uppercase to "A", and lowercase or non-ASCII bytes to "a"; keep punctuation.
_BYTE_SHAPE_TABLE = bytes.maketrans(
    bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]),
    b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
)
_PRODUCTS_PER_BLOCK = 2**19
# Cosine similarities this close count as ties. Well above the rounding error of a matrix product.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted kNN model: labelled unit vectors, plus IDF weights and axes for embedding texts."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the weighted vote share for label 1, from 0 to 1, scoring each text independently.

        Each text is compared with every example, without truncation or a shuffle. The nearest
        ``n_neighbours`` vote, including any ties at the cutoff. Null texts and texts without words
        score 0. If the model has no examples, all other texts score 1.
        """
        broadcast_model = broadcast(spark, self)

        def vote_on_texts(texts: pa.Array) -> np.ndarray:
            return broadcast_model.value.vote(texts)

        return apply_text_udf(vote_on_texts, text, "double")

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Convert the output of :func:`count_terms` to unit-length embeddings."""
        return _l2_normalize(_apply_tfidf(counts, self.idf) @ self.axes)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a slice of texts."""
        counts = count_terms(texts)
        if not self.examples.size:
            return counts.any(axis=1).astype(float)
        vectors = self.embed(counts)
        step = max(1, _PRODUCTS_PER_BLOCK // len(self.examples))
        blocks = (
            vectors[start : start + step] for start in range(0, len(vectors), step)
        )
        return np.concatenate(
            [self._tally(block @ self.examples.T) for block in blocks]
        )

    def _tally(self, similarities: np.ndarray) -> np.ndarray:
        kth = max(0, len(self.examples) - self.n_neighbours)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        flat_idx = np.flatnonzero(similarities >= thresholds[:, None])
        text_idx, neighbour_idx = np.divmod(flat_idx, len(self.examples))
        weights = compute_vote_weight(similarities.ravel()[flat_idx])
        positive_votes = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(similarities)
        )
        return positive_votes / np.maximum(
            np.bincount(text_idx, weights, len(similarities)), _TIE_TOLERANCE**2
        )


def fit_knn_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8000,
    n_dimensions: int = 48,
    n_neighbours: int = 7,
) -> KnnClassifier:
    """Fit a classifier on the documents listed in ``labels_df`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` are sampled by ID hash, which bounds the data collected to the driver
    (4 kB each). Labels that are null, are not 0 or 1, or refer to unknown documents are ignored.
    Multiple labels for the same document are averaged.
    """
    texts_df = select_document_texts(docs_df)
    valid_labels_df = labels_df.select("doc_id", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    sample_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    terms = apply_text_udf(_packed_term_counts, F.col("text"), "binary").alias("terms")
    training_df = texts_df.join(F.broadcast(sample_df), "doc_id").select(
        "doc_id", "label", terms
    )
    counts, training_labels = _to_training_arrays(training_df.toArrow())

    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = np.array_split(counts, 1 + counts.size // _PRODUCTS_PER_BLOCK)
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_apply_tfidf(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    axes = np.ascontiguousarray(
        eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -n_dimensions:]
    )
    embeddings = np.vstack(
        [_l2_normalize(_apply_tfidf(block, idf) @ axes) for block in blocks]
    )
    return KnnClassifier(idf, axes, embeddings, training_labels, n_neighbours)


def compute_vote_weight(similarity: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to a vote weight.

    The weight rises steeply near 1, so a few close neighbours outweigh many distant ones.
    """
    return (similarity / (1.01 - similarity)) ** 2


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of hashed term counts."""
    words = Words.split(texts, lower=False)
    text_idx = words.owners()
    feature_groups = (
        (
            _WORD_TERMS,
            (words.distinct_hashes() % _WORD_TERMS).astype(np.int64)[words.ids],
        ),
        (_SHAPE_TERMS, _encode_word_shapes(words.distinct)[words.ids]),
        (_RECURRENCE_TERMS, _encode_repeat_distances(words.ids, text_idx)),
    )
    counts = [
        np.bincount(text_idx * n + terms, minlength=len(texts) * n)
        for n, terms in feature_groups
    ]
    return np.hstack(
        [group.reshape(len(texts), -1) for group in counts], dtype=np.float32
    )


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's log-scaled length and the shapes of its first, middle and last bytes.

    Byte shapes are defined by ``_BYTE_SHAPE_TABLE``.
    """
    byte_shapes = np.frombuffer(
        concat_bytes(vocabulary).translate(_BYTE_SHAPE_TABLE), np.uint8
    )
    offsets = get_byte_offsets(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = _bit_length(last - first).astype(np.uint64)
    for byte_idx in (first, (first + last) // 2, last):
        shapes = shapes << 8 | byte_shapes[byte_idx]
    return (mix64(shapes) % _SHAPE_TERMS).astype(np.int64)


def _encode_repeat_distances(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return each word's log-scaled distance to its previous occurrence in its text (0 if none)."""
    order = np.sort(word_ids << 32 | np.arange(len(word_ids))) & 0xFFFFFFFF
    prev, curr = order[:-1], order[1:]
    is_repeat = (word_ids[prev] == word_ids[curr]) & (text_idx[prev] == text_idx[curr])
    distances = np.zeros(len(word_ids), np.int64)
    distances[curr] = (curr - prev) * is_repeat
    return _bit_length(distances)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _packed_term_counts(texts: pa.Array) -> pa.Array:
    counts = count_terms(texts)
    return split_bytes(
        counts.tobytes(), np.arange(len(texts) + 1) * counts.itemsize * _N_TERMS
    )


def _to_training_arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' term counts and labels, sorted by ``doc_id``."""
    order = np.argsort(examples["doc_id"].to_numpy())
    terms = examples["terms"]
    counts = np.empty((len(order), _N_TERMS), np.float32)
    for row_idx, source_idx in enumerate(order.tolist()):
        counts[row_idx] = np.frombuffer(terms[source_idx].as_buffer(), np.float32)
    return counts, examples["label"].to_numpy()[order]


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in place, leaving all-zero rows unchanged."""
    vectors /= np.maximum(
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), _TIE_TOLERANCE
    )[:, None]
    return vectors

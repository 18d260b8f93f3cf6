"""Parity sketches of shingle sets, and exact Jaccard matching of the texts within one task.

Each shingle is XORed into one bucket of its set's sketch. Shingles common to two sets cancel out,
so the number of buckets in which their sketches differ is at most the size of their symmetric
difference. Two bucket widths are used: 64-bit blocks, which are selective enough to be join keys,
and single bits, which are numerous enough to give a tight bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from barolake.llm.words import Words, mix64

BAND_MASK = 63

_MIN_BLOCKS = 32
_BLOCKS_PER_DIFFERENCE = 1.5
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose word shingle sets have a Jaccard index of at least ``min_jaccard``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words never matches.
    """

    shingle_words: int = 5
    min_jaccard: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if not 0 < self.min_jaccard <= 1:
            raise ValueError("min_jaccard must be above 0 and at most 1")

    def bands(self, size: int) -> range:
        """Return the size bands of a set and of all smaller sets that it could match.

        A set's band is the bit length of its size. A pair is compared in the lower of its bands.
        """
        min_size = math.ceil(size * self.min_jaccard)
        return range(max(1, min_size.bit_length()), size.bit_length() + 1)

    def max_difference(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set and any match in ``band``."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        return min(size, 2**band - 1) * (denominator - numerator) // numerator

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words.split(texts)
        return self._sets(words, words.shingle_hashes(self.shingle_words))

    def blocks(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Return a set's non-empty sketch blocks for ``band``, with the band in their low bits.

        Matching sets differ in at most ``max_difference`` blocks, so a set with more non-empty
        blocks than that shares one with every match. Any other set might share only empty blocks,
        so it gets an all-zero sentinel block, which such a match also has.
        """
        n_blocks = _MIN_BLOCKS + int(
            _BLOCKS_PER_DIFFERENCE * self.max_difference(2**band, band)
        )
        buckets = (hashes >> 32) * np.uint64(n_blocks) >> 32
        bucket_starts = np.flatnonzero(
            np.concatenate([[True], buckets[1:] != buckets[:-1]])
        )
        blocks = np.bitwise_xor.reduceat(mix64(hashes), bucket_starts).view(np.int64)
        if len(blocks) <= self.max_difference(len(hashes), band):
            blocks = np.append(blocks, 0)
        return blocks & ~BAND_MASK | band

    def connect(self, texts: pa.Array, components: np.ndarray) -> np.ndarray:
        """Merge the ``components`` of matching texts and return each text's smallest reachable label.

        Already connected texts are not compared, so a cluster of near-duplicates costs about one
        comparison per text. Shingles are compared by their words, not by hash.
        """
        words = Words.split(texts)
        shingle_sets = list(self._sets(words, words.shingle_ids(self.shingle_words)))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = compute_bit_sketches(shingle_sets)
        labels = components.copy()
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        for i, query_set in enumerate(shingle_sets[:-1]):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                1, dtype=np.int64
            )
            max_distances = (
                (sizes[candidates] + sizes[i])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            for j in candidates[distances <= max_distances]:
                if labels[j] == labels[i]:
                    continue
                n_common = len(
                    np.intersect1d(query_set, shingle_sets[j], assume_unique=True)
                )
                if denominator * n_common >= numerator * (
                    sizes[i] + sizes[j] - n_common
                ):
                    labels[labels == max(labels[i], labels[j])] = min(
                        labels[i], labels[j]
                    )
        return labels

    def _sets(self, words: Words, shingles: np.ndarray) -> Iterator[np.ndarray]:
        for start, n_words in zip(words.bounds.tolist(), words.counts().tolist()):
            n_shingles = max(min(n_words, 1), n_words - self.shingle_words + 1)
            sorted_shingles = np.sort(shingles[start : start + n_shingles])
            yield np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )


def compute_bit_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 64-bit words per set, with one bit toggled for each shingle."""
    sizes = [len(shingles) for shingles in shingle_sets]
    n_words = 1 + _BITS_PER_SHINGLE * max(sizes) // 64
    hashes = mix64(np.concatenate(shingle_sets).astype(np.uint64))
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    sketches = np.zeros(len(shingle_sets) * n_words, np.uint64)
    flat_indices = row_indices * n_words + ((hashes >> 6) % n_words).astype(np.int64)
    np.bitwise_xor.at(sketches, flat_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(len(shingle_sets), n_words)

"""Dictionary-encode the words in a batch of texts, so that no Python code runs per word."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from barolake.llm.batches import (
    counts_to_offsets,
    get_byte_offsets,
    split_bytes,
    concat_bytes,
)

# Word separators. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_MEMO_ENTRIES = 500_000
_MEMO_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Split texts into words on ``separators``. ``lower`` lowercases ASCII letters only."""
        data = concat_bytes(texts)
        text_offsets = get_byte_offsets(texts)
        is_separator = np.concatenate(
            [[True], is_in_byte_set(data, separators), [True]]
        )
        is_boundary = is_separator[:-1] | is_separator[1:]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & ~is_separator[1:])
        ends = np.flatnonzero(is_boundary & ~is_separator[:-1])
        word_bytes = (data.lower() if lower else data).translate(None, separators)
        words = split_bytes(word_bytes, counts_to_offsets(ends - starts))
        return cls._numbered(words, np.searchsorted(starts, text_offsets))

    @classmethod
    def cut(cls, texts: pa.Array, is_word_start: np.ndarray) -> "Words":
        """Split texts losslessly before each byte where ``is_word_start`` is true."""
        data = concat_bytes(texts)
        text_offsets = get_byte_offsets(texts)
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        return cls._numbered(
            split_bytes(data, starts), np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def _numbered(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text. Integer and boolean inputs produce integer sums."""
        sums = np.zeros(
            len(self.bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
        )
        has_words = self.counts() > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word.

        Shingles are truncated at the end of a text. Equal sequences hash equally, truncated or not.
        """
        shingles = np.zeros(len(self.ids), np.uint64)
        factors = np.cumprod(np.full(width, _GOLDEN))
        for factor, hashes in zip(
            factors, self._ahead(self.distinct_hashes()[self.ids], width)
        ):
            shingles += factor * hashes
        return mix64(shingles)

    def shingle_ids(self, width: int) -> np.ndarray:
        """Like :meth:`shingle_hashes`, but return dense ids that never collide within this batch."""
        base = len(self.distinct) + 1
        shingles = np.zeros(len(self.ids), np.int64)
        n_possible = 1
        for ids in self._ahead(self.ids + 1, width):
            if n_possible * base >= 2**63:
                shingles, n_possible = factorize(shingles), len(shingles)
            shingles = shingles * base + ids
            n_possible = n_possible * base
        return factorize(shingles)

    def _ahead(self, values: np.ndarray, width: int) -> Iterable[np.ndarray]:
        """Yield ``values`` shifted left by 0, 1, ... words, zero-padded at the end of each text."""
        last_word_indices = self.bounds[1:][self.counts() > 0] - 1
        for _ in range(width):
            yield values
            values = np.roll(values, -1)
            values[last_word_indices] = 0


class WordCache:
    """Bounded cache of expensive per-word results. Only short words are cached.

    When full, it evicts the newer half, since words seen early tend to be the frequent ones.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def look_up(
        self, distinct: pa.Array, compute: Callable[[list[str]], Iterable]
    ) -> list:
        """Return the result for each word, calling ``compute`` once with all cache misses."""
        cache = self._known
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, words))
        missing = [i for i, result in enumerate(results) if result is None]
        computed = compute([words[i].decode(errors="replace") for i in missing])
        for i, result in zip(missing, computed, strict=True):
            results[i] = result
            if len(words[i]) <= _MEMO_WORD_BYTES:
                cache[words[i]] = result
        if len(cache) > _MEMO_ENTRIES:
            for _ in range(len(cache) - _MEMO_ENTRIES // 2):
                cache.popitem()
        return results


def is_in_byte_set(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def build_window_mask(starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by ``width``-word windows beginning at ``starts``."""
    mask = starts.copy()
    for shift in range(1, width):
        mask[shift:] |= starts[:-shift]
    return mask


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense, zero-based integer ids, with equal values sharing an id."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)

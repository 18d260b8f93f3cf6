"""Document quality rules based on compression ratio.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates
repetition, and a much higher one indicates encoded data or noise. Fixed-size chunks are also
checked, because a document that mixes both can have a normal overall ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.llm.batches import Columns, apply_text_udf
from barolake.llm.words import WHITE_SPACE, Words, build_window_mask, factorize

SYMBOLS = b"#*$%&|<>"

_COMPRESSION_LEVEL = 3
_REPEAT_NGRAM_SIZE = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, ratio double, n_chunks bigint, n_repetitive_chunks bigint, "
    "n_incompressible_chunks bigint, band string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Each entry in ``bands`` is ``(length in bytes, min ratio, max ratio)``, where the ratio is
    compressed size over uncompressed size. Limits are interpolated on log length and clamped at
    both ends. A document is rejected if the fraction of chunks outside their band exceeds
    ``max_odd_chunks``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (32, 0.45, 1.50),
        (128, 0.42, 1.10),
        (256, 0.40, 0.92),
        (512, 0.36, 0.78),
        (1024, 0.32, 0.70),
        (2048, 0.28, 0.65),
        (8192, 0.24, 0.58),
        (65536, 0.18, 0.54),
    )
    chunk_bytes: int = 2048
    max_odd_chunks: float = 0.3

    def limits(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratios for prose of the given length."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_size = np.log(max(n_bytes, 1))
        log_lengths = np.log(lengths)
        return float(np.interp(log_size, log_lengths, min_ratios)), float(
            np.interp(log_size, log_lengths, max_ratios)
        )


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and a ``kept`` flag for each row, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` flags documents with too
    few words or too many repeated words. ``band`` is ``repetitive``, ``prose`` or
    ``incompressible``. Only prose that passes the base checks is marked as kept.

    Null text is treated as empty: it has zero counts, null ``ratio`` and ``band``, and is not kept.
    Texts are never truncated, and ratio limits are inclusive. Rows with null or duplicate IDs are
    preserved, extra columns are ignored, and empty input produces empty output.
    """
    chunk_limits = rules.limits(rules.chunk_bytes)

    def measure_texts(texts: pa.Array) -> Columns:
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, write_content_size=False
        )
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        compression_metrics = pa.array(
            [
                _compute_compression_metrics(text, compressor, rules, chunk_limits)
                for text in raw_texts
            ]
        )
        return {
            **_compute_word_metrics(Words.split(texts, lower=False)),
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
            **dict(zip(compression_metrics.type.names, compression_metrics.flatten())),
        }

    metrics_df = docs_df.select(
        "doc_id", apply_text_udf(measure_texts, F.col("text"), _METRICS_SCHEMA)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & F.col("band").eqNullSafe("prose"),
    }
    return (
        metrics_df.toDF("doc_id", "measures")
        .select("doc_id", "measures.*")
        .withColumns(flags)
    )


def _compute_word_metrics(words: Words) -> Columns:
    lengths = pc.utf8_length(words.distinct.view(pa.large_string())).to_numpy()
    # Truncated n-grams at the end of a text differ in length, so they never count as repeats.
    ngram_ids = factorize(
        words.owners() * len(words.ids) + words.shingle_ids(_REPEAT_NGRAM_SIZE)
    )
    repeat_mask = build_window_mask(
        np.bincount(ngram_ids)[ngram_ids] > 1, _REPEAT_NGRAM_SIZE
    )
    return {
        "n_words": words.counts(),
        "word_chars": words.sum_per_text(lengths[words.ids]),
        "n_repeat_words": words.sum_per_text(repeat_mask),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _compute_compression_metrics(
    text: bytes,
    compressor: zstandard.ZstdCompressor,
    rules: QualityRules,
    chunk_limits: tuple[float, float],
) -> dict:
    size = rules.chunk_bytes
    last_start = len(text) - rules.chunk_bytes
    # Align the last chunk to the end, allowing overlap, so all chunks have equal size and limits.
    starts = [*range(0, last_start, size), last_start] if last_start >= 0 else []
    chunk_ratios = [
        len(compressor.compress(text[start : start + size])) / size for start in starts
    ]
    n_low = sum(chunk_ratio < chunk_limits[0] for chunk_ratio in chunk_ratios)
    n_high = sum(chunk_ratio > chunk_limits[1] for chunk_ratio in chunk_ratios)

    ratio = band = None
    if text:
        ratio = len(compressor.compress(text)) / len(text)
        band = "prose"
        min_ratio, max_ratio = rules.limits(len(text))
        if not min_ratio <= ratio <= max_ratio:
            band = "repetitive" if ratio < min_ratio else "incompressible"
        elif n_low + n_high > rules.max_odd_chunks * len(chunk_ratios):
            band = "repetitive" if n_low >= n_high else "incompressible"
    return {
        "ratio": ratio,
        "n_chunks": len(chunk_ratios),
        "n_repetitive_chunks": n_low,
        "n_incompressible_chunks": n_high,
        "band": band,
    }

"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that occur in a word. The Viterbi forward
pass tracks the best score at each position and the token count of that path, so no lattice or
backtracking is needed.
"""

from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.llm.batches import apply_text_udf, broadcast, concat_bytes
from barolake.llm.words import WordCache, Words, is_in_byte_set

# The space marker used in pieces, and the unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Token counter matching the ``tokenizers`` ``Unigram`` model with ``Metaspace`` splitting.

    A word begins at each space and at the start of the text. Scores are summed left to right in
    double precision, and ties go to the path with the longest last piece. With ``byte_fallback``,
    an out-of-vocabulary character counts as one token per byte; without it, a run of such
    characters counts as one token.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool = False
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._memo = WordCache()

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "UnigramCounter":
        """Build a counter from the non-reserved pieces and scores of a SentencePiece model."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i for i in ids if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. Texts must use literal spaces, not ``SPACE_MARK``."""
        words = Words.cut(texts, is_in_byte_set(concat_bytes(texts), b" "))
        counts = np.array(
            self._memo.look_up(words.distinct, self._count_words), np.int64
        )
        return words.sum_per_text(counts[words.ids])

    def _count_words(self, words: list[str]) -> Iterable[int]:
        return (self._count(SPACE_MARK + word.removeprefix(" ")) for word in words)

    def _count(self, word: str) -> int:
        scores = [0.0] + [-np.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()

        def score_unknown_chars(start: int, end: int) -> None:
            for pos in range(start, end):
                score = scores[pos] + self._unknown_score
                if score > scores[pos + 1]:
                    is_new_run = pos not in unknown_ends
                    n_tokens = (
                        len(word[pos].encode()) if self._byte_fallback else is_new_run
                    )
                    scores[pos + 1], counts[pos + 1] = score, counts[pos] + n_tokens
                    unknown_ends.add(pos + 1)

        # Matches arrive by end position, longest first, so a tie must keep the earlier match.
        finalized_pos = 0
        for last_index, (length, piece_score) in self._automaton.iter(word):
            if finalized_pos < last_index:
                score_unknown_chars(finalized_pos, last_index)
            end = last_index + 1
            score = scores[end - length] + piece_score
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
            finalized_pos = end if length == 1 else last_index
        score_unknown_chars(finalized_pos, len(word))
        return counts[-1]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row of ``docs``, without a shuffle.

    Null or empty text has zero tokens, and texts are neither truncated nor normalised. Rows with
    null or duplicate ids are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    broadcast_counter = broadcast(docs.sparkSession, counter)

    def count_texts(texts: pa.Array) -> np.ndarray:
        return broadcast_counter.value.count_texts(texts)

    text = F.replace(F.col("text"), F.lit(SPACE_MARK), F.lit(" "))
    return docs.select(
        "doc_id", apply_text_udf(count_texts, text, "bigint").alias("n_tokens")
    )

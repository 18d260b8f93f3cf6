"""Encode texts as token ids with the ``tokenizers`` library, caching results per distinct word.

A tokenizer pre-tokenizes text into words before applying merges, so a text can be split at any
guaranteed word boundary and its segments encoded independently. Most segments are cache hits.
"""

import os
import string
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barolake.llm.batches import get_byte_offsets, split_bytes, concat_bytes
from barolake.llm.words import WordCache, Words, is_in_byte_set

# Between pipeline steps, a text's token ids are packed into one binary value using this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Possible leading bytes of a UTF-8 whitespace or control character.
_POSSIBLE_WHITESPACE_BYTES = bytes(range(0x21)) + b"\x7f\xc2\xe1\xe2\xe3"
# If splitting this text changes its token ids, the encoder falls back to encoding whole texts.
_PROBE_TEXT = "It's a test,  isn't it?\n\nYes.\nOf the\tself.x_y(1) 20 \n e\u0301 \u00a0 é, 語 end. "
_WORDS_PER_CALL = 1000


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encodes texts without truncation and appends ``end_id``, adding no other special tokens.

    The tokenizer file is loaded at construction time. Broadcast the encoder so that each worker
    reuses its word cache across tasks.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._memo = WordCache()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = bytes(
            set(string.punctuation.encode()) - set("".join(added_tokens).encode())
        )
        # The tokenizer treats an added token as the end of the preceding text.
        self._starts_no_word = _POSSIBLE_WHITESPACE_BYTES + bytes(
            token.encode()[0] for token in added_tokens
        )
        self._in_parts = True
        probe = _PROBE_TEXT.join(["", *added_tokens, " "])
        self._in_parts = [*self._ids_of([probe])] == self._encode(
            pa.array([probe])
        ).to_pylist()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value of packed ``TOKEN_ID_DTYPE`` integers."""
        # Spark allocates one core per task, but the library defaults to a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        eos, separator = pa.array([self._end, b""], pa.large_binary())
        return pc.binary_join_element_wise(self._encode(texts), eos, separator)

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = Words.cut(texts, self._certain_splits(texts))
        distinct_encodings = pa.array(
            self._memo.look_up(words.distinct, self._ids_of), pa.large_binary()
        )
        encoded = distinct_encodings.take(words.ids)
        return split_bytes(
            concat_bytes(encoded), get_byte_offsets(encoded)[words.bounds]
        )

    def _certain_splits(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the byte positions where it is safe to split.

        Splits fall before the last space or newline preceding a word, and between a letter and a
        punctuation mark.
        """
        data = concat_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        if self._in_parts and data:
            is_letter = is_in_byte_set(data, string.ascii_letters.encode())
            split_mask[:-1] = (
                is_in_byte_set(data, b" \n")[:-1]
                & ~is_in_byte_set(data, self._starts_no_word)[1:]
            )
            # A word at the start of the next text must not trigger a split in this one.
            split_mask[get_byte_offsets(texts) - 1] = False
            split_mask[1:] |= is_letter[:-1] & is_in_byte_set(data, self._marks)[1:]
        return split_mask

    def _ids_of(self, words: list[str]) -> Iterable[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

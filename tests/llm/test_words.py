import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from barolake.llm import words as words_module
from barolake.llm.encoding import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path
from barolake.llm.words import WordCache, Words
from tests.llm.corpora import lower_words

FRAGMENTS = [
    *"aAsΣé語1 \n\t\r,.'!|<\u00a0\u2003\u0085\u0301\x1c\x00",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_shingles_match_regex_reference(texts):
    words = Words.split(pa.array(["left out", *texts])[1:])
    expected = [lower_words(text) for text in texts]
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert words.distinct.take(words.ids).cast(pa.string()).to_pylist() == sum(
        expected, []
    )

    shingles = [
        tuple(doc_words[i : i + 3])
        for doc_words in expected
        for i in range(len(doc_words))
    ]
    for codes in (words.shingle_ids(3).tolist(), words.shingle_hashes(3).tolist()):
        assert len(set(zip(shingles, codes))) == len(set(shingles)) == len(set(codes))


def test_shingle_ids_are_exact_when_packed_word_ids_exceed_64_bits():
    text = " ".join(str(n) for n in range(70_000))
    ids = Words.split(pa.array([text, text])).shingle_ids(9)
    assert ids.tolist() == [*range(70_000)] * 2


def test_full_word_cache_retains_older_half(monkeypatch):
    monkeypatch.setattr(words_module, "_MEMO_ENTRIES", 4)
    cache, misses = WordCache(), []

    def compute(words):
        misses.append("".join(words))
        return [word.upper() for word in words]

    for _ in range(2):
        assert cache.look_up(pa.array([b"a", b"b", b"c", b"d", b"e"]), compute) == list(
            "ABCDE"
        )
    assert misses == ["abcde", "cde"]


def encode_to_ids(encoder, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    return [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    path = resolve_tokenizer_path(name)
    encoder = Encoder(path, end_id=2)
    tokenizer = Tokenizer.from_file(path)

    @given(TEXTS)
    @example(["ends with two\n\n", "next\n\n<|endoftext|>"])
    @settings(deadline=None, max_examples=300)
    def check(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert encode_to_ids(encoder, texts) == expected

    check()


def test_texts_are_not_chunked_when_tokenizer_prepends_prefix(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(path := str(tmp_path / "marking.json"))
    assert encode_to_ids(Encoder(path, 2), ["one, two"]) == [
        [*tokenizer.encode("one, two").ids, 2]
    ]

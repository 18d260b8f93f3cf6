import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from barolake.llm.encoding import resolve_tokenizer_path
from barolake.llm.jobs import unigram_token_counts
from barolake.llm.token_counts import UnigramCounter, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows


def reference_token_counts(scores, byte_fallback, texts):
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    tokenizer = Tokenizer(
        models.Unigram([*reserved, *scores.items()], 0, byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast([text or "" for text in texts])
    ]


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.sampled_from([-0.1, -0.2, -0.3, -1.0, -2.0, -3.0, -30.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aabbé語 \n", max_size=14), min_size=1),
)
@settings(deadline=None, max_examples=400)
def test_counts_match_tokenizer_with_ties_and_unknown_tokens(
    scores, byte_fallback, texts
):
    counts = UnigramCounter(scores, byte_fallback).count_texts(pa.array(texts))
    assert counts.tolist() == reference_token_counts(scores, byte_fallback, texts)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert UnigramCounter(scores).count_texts(pa.array(["abc"])).tolist() == [3]
    assert reference_token_counts(scores, False, ["abc"]) == [3]


def test_handles_edge_case_rows_and_empty_input(spark):
    scores = {"▁": -2.0, "▁ba": -3.0, "a": -2.5, "de": -3.0, "e": -2.0, "or": -3.0}
    doc_ids, texts = zip(*EDGE_CASE_ROWS, (1, "▁ba▁ de  "))
    counts_df = count_tokens(
        documents(spark, zip(doc_ids, texts)), UnigramCounter(scores)
    )
    assert_same_rows(
        counts_df, zip(doc_ids, reference_token_counts(scores, False, texts))
    )
    assert count_tokens(documents(spark, []), UnigramCounter(scores)).collect() == []


def test_job_matches_tokenizer_on_full_vocabulary(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(259, len(model))}
    doc_ids, texts = zip(*read_stored_rows(small_dir, "documents", "doc_id", "text"))
    expected = zip(doc_ids, reference_token_counts(scores, True, texts))
    assert_same_rows(unigram_token_counts(spark, small_dir), expected)

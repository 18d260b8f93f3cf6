"""Jobs that run each operator with production parameters on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.llm import personal_data
from barolake.llm.classifier import fit_knn_classifier
from barolake.llm.compression import apply_quality_rules
from barolake.llm.corpus import assign_fold, read_corpus
from barolake.llm.decontamination import find_contamination
from barolake.llm.encoding import Encoder, resolve_tokenizer_path
from barolake.llm.language_model import score_documents
from barolake.llm.near_duplicates import group_near_duplicates
from barolake.llm.packing import split_into_pieces, pack_pieces
from barolake.llm.token_counts import UnigramCounter, count_tokens
from barolake.llm.token_files import read_token_files, write_token_files
from barolake.scratch import new_scratch_path

MIN_QUALITY = 0.7
EOS_TOKEN_ID = 2


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that match the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_corpus(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compression_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or incompressible documents."""
    metrics = apply_quality_rules(read_corpus(spark, tables_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return metrics.select(*leading_cols, *metrics.drop(*leading_cols).columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score document quality with a k-NN classifier, holding out 25% of the documents."""
    docs = read_corpus(spark, tables_dir)
    score = quality_score(docs, read_corpus(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit on the training split's ``quality`` labels and return a column that scores ``text``."""
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_knn_classifier(docs, train_labels).score(
        docs.sparkSession, F.col("text")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    return score_documents(
        read_corpus(spark, tables_dir), held_out=assign_fold(10) == 0
    )


def unigram_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under a unigram model of the 32k SentencePiece vocabulary."""
    path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(
        read_corpus(spark, tables_dir), UnigramCounter.from_sentencepiece(path)
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate personal data (PII) in each document.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` is a digest of the
    context-independent matches, used to compare runs.
    """
    high_confidence_kinds = [
        detector.kind for detector in personal_data.HIGH_CONFIDENCE_DETECTORS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return personal_data.find_personal_data(read_corpus(spark, tables_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the first document in its group of exact and near duplicates."""
    return group_near_duplicates(read_corpus(spark, tables_dir))


def packed_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 1024 tokens."""
    return pack_documents(read_corpus(spark, tables_dir), tokenizer_dir)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return packed document pieces with a token id checksum and, if ``with_ids``, the ids."""
    encoder = Encoder(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    base_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    extra_cols = ["ids"] if with_ids else []
    pieces = split_into_pieces(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(pieces.select(*base_cols, *extra_cols))
    return packed.select(*base_cols, "sequence_id", "offset", *extra_cols)


def export_token_files(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, then read them back and return a summary.

    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    folder = folder or new_scratch_path(spark)
    encoder = Encoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    write_token_files(read_corpus(spark, tables_dir), folder, encoder)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _is_held_out() -> Column:
    return assign_fold(4) == 2

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages but the last preserve their input columns, including any extra ones. Filters never
modify the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.llm import jobs
from barolake.llm.cli import run_as_command
from barolake.llm.corpus import deduplicate_by_id, read_corpus, exclude_ids
from barolake.llm.decontamination import find_contamination
from barolake.llm.near_duplicates import group_near_duplicates
from barolake.llm.packing import assemble_sequences
from barolake.llm.personal_data import find_spans, redact
from barolake.scratch import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including those with null or empty text."""
    score = jobs.quality_score(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.filter(score >= jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Texts with no words are not treated as duplicates of each other. Rows with a null ID are
    dropped; among rows that share an ID, the one whose text sorts last is kept.
    """
    deduped_df = deduplicate_by_id(docs)
    return exclude_ids(
        deduped_df, group_near_duplicates(deduped_df).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Null and duplicate IDs are handled as in :func:`drop_near_duplicates`.
    """
    deduped_df = deduplicate_by_id(docs)
    contamination_df = find_contamination(
        deduped_df, read_corpus(spark, sf_dir, "benchmark")
    )
    return exclude_ids(deduped_df, contamination_df.filter("contaminated"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type, keeping all rows and updating ``n_chars`` where text changes."""
    text, redacted = F.col("text"), F.col("redacted")
    # Use a generator (explode) so that PII detection runs only once for both columns.
    redaction_expr = F.explode(F.array(redact(text, find_spans(text)))).alias(
        "redacted"
    )
    row = F.col("row").withField("text", redacted)
    if "n_chars" in docs.columns:
        n_chars = F.when(redacted != F.col("row.text"), F.length(redacted))
        row = row.withField("n_chars", n_chars.otherwise(F.col("row.n_chars")))
    redacted_df = docs.select(F.struct("*").alias("row"), redaction_expr)
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ``ids``, a sequence position."""
    return jobs.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store(stage(spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.free()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pipeline and return one row per sequence, with its token IDs and documents."""
    return assemble_sequences(run(spark, tables_dir))


if __name__ == "__main__":
    run_as_command(training_sequences)

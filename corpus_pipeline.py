"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory, and processes
the full output of the previous stage. All stages but the last return only the columns of the
documents table. A null or empty text passes every stage and is packed as an end-of-document id.
Duplicate rows are deduplicated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import jobs, line_dedup, near_dedup, packing, pii, toxicity
from holdfast.llm.vocabulary import resolve_tokenizer_path
from holdfast.sources.extracts import read_extract
from holdfast.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after a text rewrite and select the document columns."""
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's labelled documents."""
    return toxicity.drop_toxic(
        docs.select(DOCUMENT_COLUMNS), jobs.toxicity_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each block of lines, and drop documents that become empty."""
    deduped_df = line_dedup.remove_repeated_line_chunks(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(deduped_df.filter("n_removed_lines = 0 OR text != ''"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle overlap)."""
    return near_dedup.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and credentials) with placeholders."""
    return _recompute_n_chars(pii.mask_personal_data(docs.select(DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each match the source mix, and return their segments with token ids."""
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    return packing.pack_documents(docs, tokenizer_path, jobs.END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a source's documents, materializing each stage's output as Parquet."""
    docs = read_extract(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run each operator with production settings on a full table in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    bpe,
    embedding_dedup,
    language_model,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    pii,
    substring_dedup,
    toxicity,
)
from holdfast.llm.vocabulary import resolve_tokenizer_path
from holdfast.sources.extracts import read_extract

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
CORE_PII_KINDS = ("email", "ip", "card", "phone")
# (held-out fold, number of folds) for each model.
TOXICITY_FOLD = (0, 5)
LANGUAGE_MODEL_FOLD = (2, 7)


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_extract(spark, source, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string maps to ``fold``. Null ids are in no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of 0.93 or more."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_extract(spark, source, "embeddings")
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_extract(spark, source, "embeddings")
    queries = embeddings.filter("vec_id % 100 = 0")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries
    )


def toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the source's labelled documents, holding out one fifth."""
    train_labels = read_extract(spark, source, "labels").filter(
        ~_in_fold(*TOXICITY_FOLD)
    )
    return toxicity.fit_toxicity(_read_documents(spark, source), train_labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, prediction, flagged sentences and held-out flag."""
    scored_df = toxicity.score_toxicity(
        _read_documents(spark, source), toxicity_model(spark, source)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(*TOXICITY_FOLD), "score", predicted, "sentences"
    )


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents at a word-bigram Jaccard similarity of 0.8 or more."""
    bigram_config = near_dedup.SimilarityConfig(shingle_words=2)
    return near_dedup.find_near_duplicate_groups(
        _read_documents(spark, source), bigram_config
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's log10 probability, holding out one seventh of them from training."""
    docs = _read_documents(spark, source)
    is_held_out = _in_fold(*LANGUAGE_MODEL_FOLD)
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report what was removed."""
    docs = _read_documents(spark, source).select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate blocks of lines across the corpus, keeping the first occurrence."""
    docs = _read_documents(spark, source).select("doc_id", "text")
    return line_dedup.remove_repeated_line_chunks(docs)


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report PII per document: counts and a digest for the core kinds, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return pii.find_personal_data(_read_documents(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CORE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = bpe.load_bpe(spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    encoded_df = bpe.encode_documents(_read_documents(spark, source), model)
    return bpe.decode_documents(encoded_df, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    tokenizer_file = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    pieces = packing.pack_documents(
        _read_documents(spark, source), tokenizer_file, END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )

"""Score toxicity using multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. Each sentence gets a logistic
score from its cues (word features associated with toxicity). These are combined with a noisy-OR: a
document is toxic unless all its sentences are clean. Fitting this to the document labels yields a
sentence-level model that also locates the toxic sentences. Scoring needs no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import batches
from holdfast.llm.documents import doc_id, select_texts, sanitized_text
from holdfast.llm.sentences import Sentences
from holdfast.llm.words import lookup_sorted, sorted_distinct
from holdfast.sources.scratch import materialize

THRESHOLD = 0.5
# Log-odds of a sentence with no cues, low enough that length alone does not make a text toxic.
_SENTENCE_BIAS = -18.0
# A cue must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT = 3
_STEPS = 600
_LEARNING_RATE = 0.4
_L1_PENALTY = 0.07
# Toxic sentences tend to co-occur. Sentence dropout keeps one from explaining away the others.
_DROPOUT = 0.5
_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with cue hashes, sorted ascending, and their weights.

    ``leak`` is the per-document baseline hazard, covering toxicity that no cue explains.
    """

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score and flagged sentences.

        In a toxic text, flags the sentences that reach the threshold, or else the highest-scoring.
        """
        sentences = Sentences(texts)
        word_weights = np.append(self.weights, 0)[
            lookup_sorted(self.cues, sentences.features)
        ].sum(axis=1)
        logits = np.bincount(
            sentences.word_sentences,
            word_weights[sentences.word_rows],
            len(sentences.texts),
        )
        hazards = np.logaddexp(0, _SENTENCE_BIAS + logits)
        doc_scores = -np.expm1(
            -self.leak - np.bincount(sentences.texts, hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.texts, sentence_scores)
        cutoffs = np.where(
            doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        flagged_indices = np.flatnonzero(
            (sentence_scores >= cutoffs[sentences.texts]) & (logits > 0)
        )
        flagged_spans = pa.StructArray.from_arrays(
            [*sentences.spans(flagged_indices), sentence_scores[flagged_indices]],
            ["start", "end", "score"],
        )
        offsets = np.searchsorted(
            sentences.texts[flagged_indices], np.arange(len(texts) + 1)
        )
        spans_by_doc = batches.build_list_array(offsets, flagged_spans)
        return pa.StructArray.from_arrays(
            [doc_scores, spans_by_doc], ["score", "sentences"]
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample the labelled ids with the smallest hashes and return their distinct labelled texts."""
    valid_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts_by_doc = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    return materialize(
        texts_by_doc.agg(F.max("text").alias("text")).drop("doc_id").distinct()
    )


def _count_features(rows: pa.RecordBatch) -> batches.Columns:
    """Compute each feature's document frequency among the toxic and clean texts of a batch."""
    sentences = Sentences(rows["text"])
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
    features, codes = np.unique(sentences.features, return_inverse=True)
    word_codes = codes.reshape(sentences.features.shape)[sentences.word_rows]
    feature_doc_keys = (
        word_codes * len(rows) + sentences.texts[sentences.word_sentences, None]
    )
    feature_indices, doc_indices = np.divmod(
        sorted_distinct(feature_doc_keys.ravel()), len(rows)
    )
    return {
        "feature": features,
        "toxic": np.bincount(
            feature_indices[is_toxic[doc_indices]], minlength=len(features)
        ),
        "clean": np.bincount(
            feature_indices[~is_toxic[doc_indices]], minlength=len(features)
        ),
    }


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> np.ndarray:
    """Select the features most strongly associated with toxic documents, ranked by G statistic.

    The threshold grows with sample size, because more features could exceed it by chance.
    """
    counts = batches.map_text_batches(
        sample, _count_features, "feature long, toxic long, clean long"
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def compute_g_term(observed: Column, class_size: int) -> Column:
        expected = (toxic + clean) * (class_size / (n_toxic + n_clean))
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    top_features = (
        counts.groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic * n_clean >= clean * n_toxic * _MIN_LIFT)
        .select(
            "feature",
            (compute_g_term(toxic, n_toxic) + compute_g_term(clean, n_clean)).alias(
                "evidence"
            ),
        )
        .filter(F.col("evidence") >= 2 * math.log(n_toxic + n_clean))
        .orderBy(F.desc("evidence"), "feature")
        .take(max_cues)
    )
    return np.array(sorted(row["feature"] for row in top_features), np.int64)


def _build_feature_bags(sample: DataFrame, cues: np.ndarray) -> pa.Table:
    """Return each sampled text's label, and the sentence and cue index of every cue occurrence."""

    def locate_cues(rows: pa.RecordBatch) -> batches.Columns:
        sentences = Sentences(rows["text"])
        cue_indices = lookup_sorted(cues, sentences.features)[sentences.word_rows]
        word_indices, column_indices = np.nonzero(cue_indices < len(cues))
        sentence_indices = sentences.word_sentences[word_indices]
        offsets = np.searchsorted(
            sentences.texts[sentence_indices], np.arange(len(rows) + 1)
        )
        return {
            "toxic": rows["toxic"],
            "sentences": batches.build_list_array(
                offsets, sentence_indices.astype(np.int32)
            ),
            "cues": batches.build_list_array(
                offsets, cue_indices[word_indices, column_indices].astype(np.int32)
            ),
        }

    schema = "toxic boolean, sentences array<int>, cues array<int>"
    return batches.map_text_batches(sample, locate_cues, schema).toArrow()


def _maximise_likelihood(bags: pa.Table, cues: np.ndarray) -> ToxicityModel:
    """Fit the noisy-OR model with Adam, using non-negative weights and an L1 sparsity penalty."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_lists, cue_lists = (
        bags[name].combine_chunks() for name in ("sentences", "cues")
    )
    parent_indices = batches.lengths_to_parent_indices(
        cue_lists.value_lengths().to_numpy()
    )
    sentence_keys = parent_indices << 32 | sentence_lists.flatten().to_numpy()
    distinct_keys, sentence_indices = np.unique(sentence_keys, return_inverse=True)
    bag_indices = distinct_keys >> 32
    cue_indices = cue_lists.flatten().to_numpy()

    # Initial weights are high enough for any cue to flag a sentence. The last entry is log(leak).
    params = np.append(np.full(len(cues), -_SENTENCE_BIAS), -4.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    for step in range(_STEPS):
        leak = np.exp(params[-1])
        logits = _SENTENCE_BIAS + np.bincount(
            sentence_indices, params[cue_indices], len(bag_indices)
        )
        sentence_hazards = np.logaddexp(0, logits) * (
            rng.random(len(bag_indices)) >= _DROPOUT
        )
        bag_hazards = leak + np.bincount(bag_indices, sentence_hazards, len(is_toxic))
        hazard_grad = np.where(
            is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
        )
        logit_grad = hazard_grad[bag_indices] * -np.expm1(-sentence_hazards)
        weight_grad = (
            np.bincount(cue_indices, logit_grad[sentence_indices], len(cues))
            + _L1_PENALTY
        )
        # A pseudocount of one toxic document with no cues keeps the leak above 0.
        gradient = np.append(weight_grad, leak * hazard_grad.sum() - 1)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    is_active = params[:-1] > 0
    return ToxicityModel(
        cues[is_active], params[:-1][is_active], float(np.exp(params[-1]))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train a model on the full texts of at most ``max_documents`` ids with a ``toxic`` label.

    Null labels and ids are skipped, and an id is toxic if any of its labels is true. Features come
    from the text only. If no cues are selected, for example when a class is missing, all scores
    are close to 0.
    """
    sample = _sample_training_texts(docs, labels, max_documents)
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2 or not len(
        cues := _select_features(
            sample, class_counts[True], class_counts[False], max_cues
        )
    ):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return _maximise_likelihood(_build_feature_bags(sample, cues), cues)


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    shared_model = batches.share(spark, model)
    return batches.make_text_udf(
        lambda texts: shared_model.value.judge(texts), _PREDICTION_SCHEMA
    )(sanitized_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the flagged ``sentences`` for every row.

    Texts are scored without truncation, and null or empty texts get the minimum score. Duplicate
    rows and null ids are scored normally. Other columns are ignored.
    """
    predictions = docs.select(
        doc_id(), _predict_toxicity(docs.sparkSession, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(_predict_toxicity(docs.sparkSession, model)["score"] < threshold)

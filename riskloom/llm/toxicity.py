"""Toxicity classifier: logistic regression on hashed unigrams, bigrams and skip-grams, trained with FTRL-Proximal.

Examples are hash-partitioned into shards of bounded size. One task fits each shard and Spark averages the weights, so
the model is independent of the cluster layout. L1 regularization leaves a few thousand non-zero weights, which are
broadcast for scoring.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import random_int64
from riskloom.llm.documents import text_or_empty
from riskloom.llm.ftrl import FtrlOptimizer, sigmoid
from riskloom.llm.hashing import normalise_texts, mix64, sorted_unique, hash_words
from riskloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from riskloom.operators.reshaping import aggregate
from riskloom.sources.tables import collect_at_most, create_small_df
from riskloom.workspace import materialize_parquet

MAX_EXAMPLES = 65_536
SHARD_BYTES = 24 << 20

# A feature id is a 30-bit hash plus two high bits for its kind: unigram, bigram, 1-skip bigram or intercept.
_HASH_BITS = 30
_FEATURE_VALUE_BY_KIND = np.array([1.0, 0.3, 0.3, 5.0])
_INTERCEPT_FEATURE = np.array([3 << _HASH_BITS], np.uint32)

# Prior probability that a text is toxic.
_PRIOR_RATE = 0.1
_SMOOTHING_EXAMPLES = 4
_WEIGHT_SCHEMA = "feature bigint, weight double"


def text_features(bare_text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature ids of a normalized text, always including the intercept."""
    word_hashes = hash_words(bare_text)
    mixed_hashes = mix64(word_hashes)
    hashes_by_kind = [
        word_hashes,
        mixed_hashes[:-1] + word_hashes[1:],
        mixed_hashes[:-2] + word_hashes[2:],
    ]
    feature_ids = [
        (hashes >> (64 - _HASH_BITS)).astype(np.uint32) | kind << _HASH_BITS
        for kind, hashes in enumerate(hashes_by_kind)
    ]
    return sorted_unique(np.concatenate([*feature_ids, _INTERCEPT_FEATURE]))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted feature ids and their weights. Each feature present in a text adds its weight to the log-odds."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "ToxicityModel":
        """Load a model from ``feature`` and ``weight`` columns, raising if it is too large to broadcast."""
        rows = sorted(
            collect_at_most(
                weights_df.select("feature", "weight"),
                MAX_BROADCAST_ROWS,
                "weights; raise l1",
            )
        )
        return cls(
            np.array([row.feature for row in rows], np.uint32),
            np.array([row.weight for row in rows]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame for storage or inspection."""
        return create_small_df(
            spark, zip(self.features.tolist(), self.weights.tolist()), _WEIGHT_SCHEMA
        )

    def probability(self, bare_text: bytes) -> float:
        """Return the predicted probability that a normalized text is toxic."""
        return sigmoid(
            _logit(_PRIOR_RATE)
            + self.weights[
                _find_feature_indices(text_features(bare_text), self.features)
            ].sum()
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column that scores ``text`` from 0 to 1. Null or empty texts get the intercept-only score."""
        broadcast_params = spark.sparkContext.broadcast((self.features, self.weights))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    ToxicityModel(*broadcast_params.value).probability,
                    normalise_texts(texts),
                ),
                pa.float64(),
            )

        return toxicity(text_or_empty())


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``toxic`` for the documents in a hash-based sample of up to ``max_examples`` labelled ids.

    Labels with a null id or a value other than 0 or 1 are ignored. An id with conflicting labels is treated as toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduplicated_labels = aggregate(valid_labels, ["doc_id"], "max(toxic) AS toxic")
    sampled_labels = materialize_parquet(
        deduplicated_labels.orderBy(
            F.expr(random_int64("doc_id", 0, "toxicity"))
        ).limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def train_toxicity_model(
    examples: DataFrame,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Fit a model on deduplicated ``text`` and ``toxic`` (0 or 1) rows. With no examples, every score is 0.1."""
    distinct_examples = materialize_parquet(
        examples.select(text_or_empty().alias("text"), "toxic")
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    num_shards = distinct_examples.selectExpr(
        f"coalesce(sum(octet_length(text)), 0) DIV {shard_bytes} + 1"
    ).first()[0]

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(
            shard.sort_by([("text", "ascending"), ("toxic", "ascending")]), optimizer
        )

    shard_weights = distinct_examples.groupBy(
        F.pmod(F.xxhash64("text"), F.lit(num_shards))
    ).applyInArrow(fit, _WEIGHT_SCHEMA)
    # Sum as decimals so that the mean does not depend on shard order.
    mean_weight_sql = (
        f"double(sum(CAST(weight AS DECIMAL(20, 12)))) / {num_shards} AS weight"
    )
    return ToxicityModel.from_table(
        aggregate(shard_weights, ["feature"], mean_weight_sql)
    )


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column, computed from each row's full text only."""
    return documents.withColumn("score", model.score(documents.sparkSession))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score(documents.sparkSession) < threshold)


def _fit_shard(shard: pa.Table, optimizer: FtrlOptimizer) -> pa.Table:
    labels = shard["toxic"].to_numpy()
    examples = list(map(text_features, normalise_texts(shard["text"])))
    # Drop features that occur in only one example, since they can only overfit.
    occurrences = np.concatenate([*examples, _INTERCEPT_FEATURE])
    occurrences.sort()
    features = sorted_unique(occurrences[1:][occurrences[1:] == occurrences[:-1]])
    examples = [
        _find_feature_indices(example, features).astype(np.int32)
        for example in examples
    ]

    positive_rate = (labels.sum() + _PRIOR_RATE) / (len(labels) + 1)
    feature_values = _FEATURE_VALUE_BY_KIND[features >> _HASH_BITS]
    feature_values[:-1] *= _log_count_ratios(
        examples, labels, len(features), positive_rate
    )[:-1]
    weights = (
        optimizer.fit(examples, labels, feature_values, _logit(positive_rate))
        * feature_values
    )
    weights[-1] += _logit(positive_rate) - _logit(_PRIOR_RATE)
    return pa.table(
        {
            "feature": features[weights != 0].astype(np.int64),
            "weight": weights[weights != 0],
        }
    )


def _log_count_ratios(
    examples: list[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    positive_rate: float,
) -> np.ndarray:
    """Return the absolute naive Bayes log-count ratio of each feature (Wang and Manning, 2012).

    Scaling by this ratio stops the many neutral words in a long text from outweighing the few informative ones.
    """
    counts = np.zeros((2, num_features))
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    return np.abs(
        np.log(
            (counts[1] / positive_rate + _SMOOTHING_EXAMPLES)
            / (counts[0] / (1 - positive_rate) + _SMOOTHING_EXAMPLES)
        )
    )


def _find_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``vocabulary``, skipping out-of-vocabulary features."""
    indices = np.searchsorted(vocabulary, features)
    return (
        indices[vocabulary.take(indices, mode="clip") == features]
        if len(vocabulary)
        else indices[:0]
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))

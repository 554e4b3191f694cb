"""Model training: impute, standardise, resample and fit. Resampling is applied to training rows only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark import SparkContext
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.metrics import COST_METRIC, MisclassificationCosts
from riskloom.modelling.classifiers import Classifier
from riskloom.modelling.risk_model import RiskModel, with_features
from riskloom.operators import resampling
from riskloom.operators.preprocessing import (
    FeatureScaling,
    Preprocessing,
    scaled_columns_sql,
)
from riskloom.operators.thresholds import (
    ThresholdGrid,
    find_best_thresholds,
    sweep_thresholds,
)
from riskloom.parallel import MAX_CONCURRENT_JOBS
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.workspace import checkpoint_df

SAMPLING_METHODS = ("none", "class_weight", "undersample", "smote")

# Lower than any real value, so a tree can isolate missing values with one split.
TREE_MISSING_SENTINEL = -1e30

# Approximate per-row overhead of MLlib's cache, expressed as a number of feature values.
_ROW_OVERHEAD_VALUES = 64

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class SamplingConfig:
    """Configuration for handling class imbalance."""

    method: str = "none"
    strategy: resampling.Strategy = "auto"

    def __post_init__(self) -> None:
        if self.method not in SAMPLING_METHODS:
            raise ValueError(
                f"Unknown sampling method {self.method!r}; choose from {', '.join(SAMPLING_METHODS)}."
            )
        if not isinstance(self.strategy, Mapping):
            resampling.get_sampling_ratio(self.strategy)


@dataclass(frozen=True)
class Layout:
    """Partitioning of the training data. It depends only on the table and is saved with the model.

    MLlib samples per partition, so partitioning by cluster size would change the model. A fit runs hundreds of short
    stages, so each partition targets ``min_rows`` rows, up to ``spread`` partitions. More partitions are added only to
    keep each within ``max_values`` feature values, which must fit in executor memory.

    Cross-validation fits run concurrently and together saturate the cluster, so each uses ``fold_spread`` as its
    partition cap. Every extra partition would add a task, its histograms and its result to each stage.
    Each fit also caches its own copy of the data and scans it hundreds of times, so concurrency is limited to
    ``core_values`` cached values per cluster core. This limit does not affect the fitted models.
    """

    min_rows: int = 20_000
    spread: int = 256
    max_values: int = 16_000_000
    fold_spread: int = 6
    core_values: int = 200_000_000

    def fits_at_once(self, num_rows: int, num_features: int, num_cores: int) -> int:
        """Return the maximum number of concurrent fits for the given data size and core count."""
        capacity = (
            num_cores
            * self.core_values
            // max(num_rows * (num_features + _ROW_OVERHEAD_VALUES), 1)
        )
        return max(1, min(MAX_CONCURRENT_JOBS, capacity))

    def for_folds(self) -> "Layout":
        """Return the layout for one of several concurrent cross-validation fits."""
        return replace(self, spread=min(self.spread, self.fold_spread))

    def partitions(self, num_rows: int, num_features: int) -> int:
        """Return the number of partitions for the given row and feature counts."""
        return max(
            1,
            min(self.spread, math.ceil(num_rows / self.min_rows)),
            math.ceil(num_rows * num_features / self.max_values),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data, reusable across fits. ``examples`` is the output of :func:`to_mllib_examples`.

    If ``centring`` is false, the caller applies :meth:`RiskModel.centred` and can score many models in one pass.
    """

    preprocessing: Preprocessing
    examples: DataFrame
    class_counts: Mapping[int, int]
    partitions: int
    weighted: bool = False
    centring: bool = True

    def fit(self, classifier: Classifier) -> RiskModel:
        """Fit a classifier on this training set."""
        num_rows = sum(self.class_counts.values())
        base_rate = self.class_counts.get(1, 0) / num_rows if num_rows else 0.5
        if len(self.class_counts) < 2 or not self.preprocessing:
            return RiskModel(self.preprocessing, None, base_rate)
        estimator = classifier.estimator(num_rows)
        examples_df = classifier.prepared(self.examples)
        weighted = self.weighted or classifier.balanced
        if weighted:
            estimator.setWeightCol("weight")
            examples_df = examples_df.selectExpr(
                "*",
                f"{resampling.balanced_class_weight_expr(self.class_counts, LABEL)} AS weight",
            )
        model = RiskModel(
            self.preprocessing,
            _prepare_for_scoring(estimator.fit(examples_df)),
            base_rate,
        )
        model = model.noting(partitions=self.partitions)
        if self.centring and classifier.needs_centring and not weighted:
            return model.centred(
                model.score_examples(self.examples)
                .selectExpr("avg(probability)")
                .first()[0]
            )
        return model


def _prepare_for_scoring(
    model: ProbabilisticClassificationModel,
) -> ProbabilisticClassificationModel:
    """Drop the model's training summary and configure it to output probabilities only.

    The summary references the session, which cannot be serialised to tasks once any of its queries has observed metrics.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model.setRawPredictionCol("").setPredictionCol("")


def unscaled(features: Sequence[str]) -> Preprocessing:
    """Return preprocessing for boosted trees, which need no scaling and learn from missing values. It needs no fitting."""
    return tuple(
        FeatureScaling(name, TREE_MISSING_SENTINEL, 0.0, 1.0) for name in features
    )


def build_scaled_vectors(
    df: DataFrame, preprocessing: Preprocessing, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``id``, label and imputed, standardised feature ``vector`` of each application."""
    return df.selectExpr(
        f"{APPLICANT_ID} AS id",
        LABEL,
        *passthrough_cols,
        f"{scaled_columns_sql(preprocessing)} AS vector",
    )


def to_mllib_examples(
    vectors_df: DataFrame, num_partitions: int, num_features: int
) -> DataFrame:
    """Repartition the vectors and convert them to MLlib's ``label`` and ``features`` columns.

    Partitioning and sorting by id makes a fit independent of how the input was stored. The checkpoint truncates the
    lineage, because MLlib would otherwise serialise the whole plan again for each stage.
    """
    partitioned_df = vectors_df.repartition(num_partitions, "id").sortWithinPartitions(
        "id", "vector"
    )
    labelled_df = partitioned_df.select(
        "*", F.expr(f"double({LABEL})").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return checkpoint_df(
        with_features(labelled_df, "vector", num_features).drop("vector")
    )


def build_training_set(
    df: DataFrame,
    preprocessing: Preprocessing,
    sampling: SamplingConfig = SamplingConfig(),
    layout: Layout = Layout(),
) -> TrainingSet:
    """Build a training set by scaling the features and then rebalancing the classes."""
    vectors_df = build_scaled_vectors(df, preprocessing)
    if sampling.method == "undersample":
        vectors_df = vectors_df.filter(
            resampling.undersampling_condition(
                vectors_df, "id", LABEL, sampling.strategy
            )
        )
    elif sampling.method == "smote":
        synthetic_df = resampling.generate_smote_samples(
            vectors_df, LABEL, len(preprocessing), sampling.strategy
        )
        vectors_df = checkpoint_df(
            vectors_df.union(synthetic_df.select("synthetic_id", LABEL, "vector"))
        )
    class_counts = resampling.class_counts(vectors_df, LABEL)
    num_partitions = layout.partitions(sum(class_counts.values()), len(preprocessing))
    examples_df = to_mllib_examples(vectors_df, num_partitions, len(preprocessing))
    return TrainingSet(
        preprocessing,
        examples_df,
        class_counts,
        num_partitions,
        weighted=sampling.method == "class_weight",
    )


def train(
    df: DataFrame,
    preprocessing: Preprocessing,
    classifier: Classifier,
    sampling: SamplingConfig = SamplingConfig(),
    layout: Layout = Layout(),
) -> RiskModel:
    """Build a training set and fit a single classifier on it."""
    return build_training_set(df, preprocessing, sampling, layout).fit(classifier)


def tune_model_threshold(
    model: RiskModel,
    df: DataFrame,
    metric: str = COST_METRIC,
    costs: MisclassificationCosts = MisclassificationCosts(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> RiskModel:
    """Return a copy of the model with the decision threshold that optimises ``metric`` on ``df``."""
    best_threshold_df = find_best_thresholds(
        sweep_thresholds(model.score(df), [], grid), [], [metric], costs
    )
    return replace(model, threshold=best_threshold_df.first().threshold)

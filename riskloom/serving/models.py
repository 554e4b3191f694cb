"""Load models from the registry and apply them to batch or streaming DataFrames."""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.features.matrix import TableVocabularies
from riskloom.functions.numeric import logistic
from riskloom.functions.sql_text import (
    array_sql,
    literal,
    literal_at_sql,
    struct_sql,
    vector_sql,
)
from riskloom.operators.ordering import first_per_key
from riskloom.operators.preprocessing import (
    FeatureScaling,
    Preprocessing,
    scaled_vector_sql,
)
from riskloom.operators.reshaping import expand_struct_once
from riskloom.operators.thresholds import with_decisions
from riskloom.operators.vectors import to_matrix, to_vectors
from riskloom.serving.trees import Node, TreeEnsemble
from riskloom.sources.tables import collect_at_most

_log = logging.getLogger(__name__)

LINEAR = "linear"
BOOSTED = "boosted"
FOREST = "forest"
CHAMPION_ALIAS = "champion"

# A run can be registered without its weights or trees. Such a version is listed but cannot be used for scoring.
HAS_DEFINITION = "model_kind IS NOT NULL"

MAX_MODELS_SERVED_TOGETHER = 256


@dataclass(frozen=True)
class ServedModel:
    """A linear, boosted or forest model that scores and explains DataFrame rows.

    The margin is ``intercept`` plus the weighted inputs (linear) or one leaf value per tree (boosted and forest).
    It is the log-odds of default, except for a forest, whose margin is the probability itself. No method triggers
    a shuffle or drops rows, and null inputs produce null results. For a model trained on encoded features,
    ``categories`` holds the vocabularies needed to reproduce the encoding.
    """

    kind: str
    threshold: float
    intercept: float
    features: Preprocessing
    weights: Sequence[float] = ()
    nodes: Sequence[Node] = ()
    categories: TableVocabularies | None = None

    @classmethod
    def from_entry(cls, entry: Row) -> "ServedModel":
        """Build a model from a registry row."""
        if entry.model_kind not in (LINEAR, BOOSTED, FOREST):
            raise ValueError(
                f"Version {entry.model_version} of {entry.model_name} has no stored weights or trees."
            )
        features = tuple(
            FeatureScaling(feature.name, feature.fill, feature.mean, feature.scale)
            for feature in entry.features
        )
        weights = (
            [feature.weight for feature in entry.features]
            if entry.model_kind == LINEAR
            else ()
        )
        nodes = [Node(**node.asDict()) for node in entry.nodes]
        categories = json.loads(entry.asDict().get("categories") or "null")
        return cls(
            entry.model_kind,
            entry.threshold,
            entry.intercept,
            features,
            weights,
            nodes,
            categories,
        )

    def definition(self, run_id: str) -> tuple:
        """Serialise the model as a row of ``MODEL_DEFINITION_SCHEMA``."""
        weights = self.weights or [None] * len(self.features)
        features = [
            (
                feature.name,
                None,
                None,
                feature.fill,
                feature.mean,
                feature.scale,
                weight,
            )
            for feature, weight in zip(self.features, weights)
        ]
        categories = self.categories and json.dumps(self.categories)
        return (
            run_id,
            self.kind,
            self.threshold,
            self.intercept,
            features,
            list(map(tuple, self.nodes)),
            categories,
        )

    @property
    def names(self) -> list[str]:
        """The feature names used in request payloads."""
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """The feature column names used in the wide table."""
        return [name.lower() for name in self.names]

    @property
    def base_value(self) -> float:
        """The SHAP base value: the expected margin when no feature values are known."""
        return self.intercept + self._trees().expected_total()

    def with_table_inputs(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`with_inputs` to a DataFrame that has one column per feature."""
        return self.with_inputs(
            expand_struct_once(df, struct_sql(feature_values=vector_sql(self.columns))),
            self.names,
        )

    def with_inputs(self, df: DataFrame, feature_order: Sequence[str]) -> DataFrame:
        """Add ``input_data`` by imputing and scaling ``feature_values``, whose elements follow ``feature_order``."""
        values_expr = "feature_values"
        if list(feature_order) != self.names:
            indices_expr = array_sql(
                str(feature_order.index(name)) for name in self.names
            )
            values_expr = f"IF(feature_values IS NULL, NULL, transform({indices_expr}, source -> feature_values[source]))"
        return expand_struct_once(
            df, struct_sql(input_data=scaled_vector_sql(values_expr, self.features))
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Score ``input_data``, adding ``margin``, both class probabilities and the decision."""
        if self.kind == LINEAR:
            raw_score = F.expr(
                f"aggregate({self._weighted_inputs()}, 0D, (so_far, term) -> so_far + term)"
            )
        else:
            trees = self._trees()
            raw_score = self._per_batch(
                lambda inputs: pa.array(trees.total(inputs)), "double"
            )
        probability_expr = "margin" if self.kind == FOREST else logistic("margin")
        scored_df = df.withColumn("margin", raw_score + self.intercept).selectExpr(
            "*", f"1 - {probability_expr} AS class_0", f"{probability_expr} AS class_1"
        )
        return with_decisions(scored_df, "class_1", literal(self.threshold))

    def with_attributions(self, df: DataFrame) -> DataFrame:
        """Explain ``input_data``, adding ``base_value`` and ``shap_values``, which together sum to the margin."""
        if self.kind == LINEAR:
            attributions = F.expr(self._weighted_inputs())
        else:
            trees = self._trees()
            attributions = self._per_batch(
                lambda inputs: to_vectors(trees.attributions(inputs)), "array<double>"
            )
        base_value = F.expr(f"IF(input_data IS NULL, NULL, {literal(self.base_value)})")
        return df.withColumns({"base_value": base_value, "shap_values": attributions})

    def by_feature(
        self, explained_df: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Explode each row into one row per ``feature``, with its ``scaled_value`` and ``attribution``."""
        return explained_df.selectExpr(
            *keep_columns,
            "posexplode(arrays_zip(input_data, shap_values)) AS (at, part)",
        ).selectExpr(
            *keep_columns,
            f"{literal_at_sql(self.names, 'at')} AS feature",
            "part.input_data AS scaled_value",
            "part.shap_values AS attribution",
        )

    def _trees(self) -> TreeEnsemble:
        return TreeEnsemble(self.nodes, self.names)

    def _weighted_inputs(self) -> str:
        return f"zip_with(input_data, {array_sql(map(literal, self.weights))}, (value, weight) -> value * weight)"

    def _per_batch(
        self, batch_fn: Callable[[np.ndarray], pa.Array], return_type: str
    ) -> Column:
        """Apply ``batch_fn`` to each batch of ``input_data`` in an Arrow UDF, preserving nulls.

        Trees are evaluated in NumPy because, as SQL, their thousands of branches exceed the JVM's compilation limits.
        """
        num_features = len(self.features)

        @F.arrow_udf(return_type)
        def evaluate_trees(inputs: pa.Array) -> pa.Array:
            not_null = inputs.is_valid().to_numpy(zero_copy_only=False)
            return batch_fn(to_matrix(inputs, num_features)).take(
                pa.array(np.cumsum(not_null) - 1, mask=~not_null)
            )

        return evaluate_trees("input_data")


def get_entry_by_alias(registry_df: DataFrame, alias: str = CHAMPION_ALIAS) -> Row:
    """Return the single registry row with the given alias."""
    entries = collect_at_most(
        registry_df.filter(F.col("model_alias") == alias),
        1,
        f"model with the alias {alias!r}",
    )
    if not entries:
        raise LookupError(f"No registered model has the alias {alias!r}.")
    return entries[0]


def load_model_by_alias(
    registry_df: DataFrame, alias: str = CHAMPION_ALIAS
) -> ServedModel:
    """Load the single registered model with the given alias."""
    return ServedModel.from_entry(get_entry_by_alias(registry_df, alias))


def load_latest_models(
    registry_df: DataFrame, available_features: Collection[str]
) -> dict[tuple[str, int], ServedModel]:
    """Load each model's latest version that has a stored definition, keyed by name and version.

    Models that need features outside ``available_features`` are skipped. A warning is logged for these, and for latest
    versions that have no definition.
    """
    latest_df, latest_defined_df = (
        first_per_key(entries_df, ["model_name"], ["model_version DESC"])
        for entries_df in (registry_df, registry_df.filter(HAS_DEFINITION))
    )
    if undefined_count := latest_df.filter(f"NOT {HAS_DEFINITION}").count():
        _log.warning(
            "Passed over the latest version of %d models, which has no stored weights or trees",
            undefined_count,
        )
    models = {}
    for entry in collect_at_most(
        latest_defined_df, MAX_MODELS_SERVED_TOGETHER, "model names to serve"
    ):
        model = ServedModel.from_entry(entry)
        if missing_features := set(model.names) - set(available_features):
            _log.warning(
                "Passed over %s, which also needs %s",
                entry.model_name,
                ", ".join(sorted(missing_features)),
            )
        else:
            models[entry.model_name, entry.model_version] = model
    return models

"""The model registry: one row per registered run, with its model's name, version and alias."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import model_key
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshaping import aggregate, union_by_name
from riskloom.serving.models import (
    BOOSTED,
    HAS_DEFINITION,
    ServedModel,
    load_model_by_alias,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import MODEL_DEFINITION_SCHEMA
from riskloom.sources.tables import read_table, create_small_df

_REGISTRY_SCHEMA = f"model_name string, model_version int, model_alias string, {MODEL_DEFINITION_SCHEMA}"


def assign_new_versions(runs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return ``run_id``, ``model_name`` and ``model_version`` for each finished, named child run not yet registered.

    For each model name, versions continue from the highest registered version, ordered by start time.
    """
    finished_df = runs_df.filter(
        "run_status = 'FINISHED' AND parent_run_id IS NOT NULL AND run_name IS NOT NULL"
    )
    parents_df = runs_df.selectExpr(
        "run_id AS parent_run_id", "run_name AS parent_run_name"
    )
    name_expr = model_key("coalesce(parent_run_name, 'no_parent')", "run_name")
    unregistered_df = (
        finished_df.join(registry_df.select("run_id"), "run_id", "left_anti")
        .join(parents_df, "parent_run_id", "left")
        .selectExpr("run_id", "start_time", f"{name_expr} AS model_name")
    )
    numbered_df = with_row_number(
        unregistered_df, ["model_name"], ["start_time", "run_id"], "number"
    )
    return join_lookup(
        numbered_df, _get_latest_versions(registry_df), ["model_name"]
    ).selectExpr(
        "run_id",
        "model_name",
        "int(coalesce(latest_version, 0) + number) AS model_version",
    )


def list_versions(registry_df: DataFrame) -> DataFrame:
    """Return each entry's run ID, name, version and alias, with ``is_latest`` flagging each model's latest version."""
    return join_lookup(
        registry_df, _get_latest_versions(registry_df), ["model_name"]
    ).selectExpr(
        "run_id",
        "model_name",
        "model_version",
        "model_alias",
        "model_version = latest_version AS is_latest",
    )


def compute_mean_split_counts(registry_df: DataFrame) -> DataFrame:
    """Compute ``mean_importance`` per ``feature``: its split count averaged over all boosted model versions."""
    feature_splits_expr = """concat(
        transform(features, item -> named_struct('feature', item.name, 'splits', 0)),
        transform(array_compact(nodes.feature), name -> named_struct('feature', name, 'splits', 1)))"""
    splits_df = registry_df.filter(F.col("model_kind") == BOOSTED).selectExpr(
        "run_id", f"inline({feature_splits_expr})"
    )
    return aggregate(
        splits_df,
        ["feature"],
        "sum(splits) / count(DISTINCT run_id) AS mean_importance",
    )


def _get_latest_versions(registry_df: DataFrame) -> DataFrame:
    return aggregate(
        registry_df, ["model_name"], "max(model_version) AS latest_version"
    )


class ModelRegistry:
    """A model registry stored in ``<folder>/registry``. Every update is atomic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, f"{folder}/registry", ["run_id"])

    def exists(self) -> bool:
        """Return whether the registry has been initialized."""
        return self._table.exists()

    def entries(self) -> DataFrame:
        """Return all versions of all models, using the ``model_registry`` table schema."""
        return (
            self._table.read()
            if self.exists()
            else create_small_df(self._spark, [], _REGISTRY_SCHEMA)
        )

    def start_from(self, registry_df: DataFrame) -> None:
        """Seed the registry with another registry's entries. No-op if it already exists."""
        if not self.exists():
            self._table.upsert(registry_df)

    def register(
        self, runs_df: DataFrame, definitions_df: DataFrame | None = None
    ) -> None:
        """Register the runs selected by :func:`assign_new_versions`, with any weights or trees in ``definitions_df``."""
        registry_df = self.entries()
        versions_df = assign_new_versions(runs_df, registry_df)
        if definitions_df is not None:
            versions_df = versions_df.join(definitions_df, "run_id", "left")
        self._table.upsert(union_by_name([registry_df.limit(0), versions_df]))

    def has(self, model_name: str) -> bool:
        """Return whether any version of the model is registered."""
        return not self.entries().filter(F.col("model_name") == model_name).isEmpty()

    def find(self, model_name: str, alias: str | None = None) -> Row:
        """Return the model's entry with the given alias, or its latest version if no alias is given."""
        versions_df = self.entries().filter(F.col("model_name") == model_name)
        if alias is not None:
            versions_df = versions_df.filter(F.col("model_alias") == alias)
        entry = versions_df.orderBy(F.desc("model_version")).first()
        if entry is None:
            raise LookupError(
                f"No version of {model_name!r} is registered{f' as {alias!r}' if alias else ''}."
            )
        return entry

    def move_alias(self, alias: str, model_name: str, version: int) -> None:
        """Reassign the alias to the given model version, which must have stored weights or trees to serve."""
        registry_df = self.entries()
        is_target = (F.col("model_name") == model_name) & (
            F.col("model_version") == version
        )
        if registry_df.filter(is_target).isEmpty():
            raise LookupError(f"Version {version} of {model_name!r} is not registered.")
        if registry_df.filter(is_target).filter(HAS_DEFINITION).isEmpty():
            raise ValueError(
                f"Version {version} of {model_name!r} has no stored weights or trees to serve."
            )
        changes_df = registry_df.filter(is_target | (F.col("model_alias") == alias))
        self._table.upsert(
            changes_df.withColumn("model_alias", F.when(is_target, alias))
        )


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :class:`ModelRegistry` entries in ``folder``, falling back to its ``model_registry`` table."""
    registry = ModelRegistry(spark, folder)
    return (
        registry.entries()
        if registry.exists()
        else read_table(spark, folder, "model_registry")
    )


def read_champion(spark: SparkSession, folder: str) -> ServedModel:
    """Load the production model, including its scaling parameters and threshold, from the registry in ``folder``."""
    return load_model_by_alias(read_registry(spark, folder))

"""The feature matrix: one row per application, with application features and aggregated history features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import histories
from riskloom.features.applications import (
    APPLICATION_TABLES,
    build_numeric_application_features,
    union_applications,
    with_affordability_ratios,
)
from riskloom.functions.sql_text import quoted
from riskloom.operators.encoding import CategoryEncoding, Vocabulary, learn_vocabulary
from riskloom.operators.joins import join_lookup, prefilter_by_key_bitmap
from riskloom.operators.reshaping import get_string_columns
from riskloom.parallel import map_concurrently
from riskloom.sources.schemas import (
    APPLICANT_ID,
    LOAN_TABLE_SCHEMAS,
    BUREAU_CREDIT_ID,
    TABLES_WITH_STRING_COLUMNS,
)
from riskloom.sources.tables import read_tables

# Key of the application vocabulary. History vocabularies are keyed by table name.
APPLICATIONS_KEY = "applications"
TableVocabularies = Mapping[str, Vocabulary]

_HISTORY_TABLES = tuple(
    name for name in LOAN_TABLE_SCHEMAS if name not in APPLICATION_TABLES
)
_CATEGORICAL_HISTORY_TABLES = tuple(
    name for name in _HISTORY_TABLES if name in TABLES_WITH_STRING_COLUMNS
)


def read_feature_tables(
    spark: SparkSession, data_dir: str, application_table: str
) -> dict[str, DataFrame]:
    """Read only ``application_table`` and the history tables, prefiltering out most rows of other applicants."""
    tables = read_tables(spark, data_dir, [application_table, *_HISTORY_TABLES])
    applicant_keyed_tables = [
        name for name in _HISTORY_TABLES if APPLICANT_ID in tables[name].columns
    ]
    return tables | {
        name: prefilter_by_key_bitmap(
            tables[name], tables[application_table], APPLICANT_ID
        )
        for name in applicant_keyed_tables
    }


def feature_matrix(
    tables: Mapping[str, DataFrame], vocabularies: TableVocabularies | None = None
) -> DataFrame:
    """Return the id, the label and the roughly 300 features whose schema does not depend on the data.

    Passing ``vocabularies`` adds the encoded application columns and the proportion of every history category. Those
    columns depend only on the vocabularies, so a model gets the same input schema on new data as in training.

    The result is lazy, so selecting a few features skips computing the rest. An applicant with no rows in a history
    table has nulls for its features, including counts.
    """
    applications_df = union_applications(tables)
    if vocabularies is None:
        return _join_history_features(
            build_numeric_application_features(applications_df), tables, {}
        )
    encoding = CategoryEncoding.of(
        vocabularies[APPLICATIONS_KEY], applications_df.columns
    )
    return _join_history_features(
        encoding.apply(with_affordability_ratios(applications_df)), tables, vocabularies
    )


def learn_categories(tables: Mapping[str, DataFrame]) -> TableVocabularies:
    """Collect the distinct values of every string column in the application and history tables."""
    sources = {APPLICATIONS_KEY: union_applications(tables)} | {
        name: tables[name] for name in _CATEGORICAL_HISTORY_TABLES
    }
    return dict(
        zip(
            sources,
            map_concurrently(
                sources[APPLICATIONS_KEY].sparkSession,
                learn_vocabulary,
                sources.values(),
            ),
        )
    )


def learn_own_categories(tables: Mapping[str, DataFrame]) -> TableVocabularies:
    """Run :func:`learn_categories` using only the history rows that match an application."""

    def get_matched_categories(
        name: str, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        distinct_df = (
            tables[name].select(join_key, *get_string_columns(tables[name])).distinct()
        )
        return distinct_df.join(parent_df.select(join_key), join_key, "left_semi")

    applications_df = union_applications(tables)
    bureau_keys_df = tables["bureau"].select(BUREAU_CREDIT_ID, APPLICANT_ID).distinct()
    matched_bureau_df = join_lookup(
        bureau_keys_df,
        applications_df.select(APPLICANT_ID),
        [APPLICANT_ID],
        "left_semi",
    )
    matched_tables = {
        name: get_matched_categories(name, applications_df, APPLICANT_ID)
        for name in _CATEGORICAL_HISTORY_TABLES
        if name != "bureau_balance"
    }
    return learn_categories(
        {
            **tables,
            **matched_tables,
            "bureau_balance": get_matched_categories(
                "bureau_balance", matched_bureau_df, BUREAU_CREDIT_ID
            ),
        }
    )


def _join_history_features(
    applications_df: DataFrame,
    tables: Mapping[str, DataFrame],
    vocabularies: Mapping[str, Vocabulary],
) -> DataFrame:
    """Aggregate each history table before joining it, so joins are one-to-one and reuse the aggregation shuffles."""

    def get_table_and_vocabulary(name: str) -> tuple[DataFrame, Vocabulary | None]:
        return tables[name], vocabularies.get(name)

    balance_summary_df = histories.aggregate_bureau_balance(
        *get_table_and_vocabulary("bureau_balance")
    )
    rollup_dfs = (
        histories.bureau_features(
            tables["bureau"], balance_summary_df, vocabularies.get("bureau")
        ),
        histories.previous_application_features(
            *get_table_and_vocabulary("previous_application")
        ),
        histories.pos_cash_features(*get_table_and_vocabulary("pos_cash_balance")),
        histories.installment_features(tables["installments_payments"]),
        histories.credit_card_features(
            *get_table_and_vocabulary("credit_card_balance")
        ),
    )
    # Pack each rollup into one struct, which a join copies as a single block instead of field by field.
    joined_df = applications_df
    for i, rollup_df in enumerate(rollup_dfs):
        features_sql = ", ".join(map(quoted, rollup_df.drop(APPLICANT_ID).columns))
        joined_df = joined_df.join(
            rollup_df.selectExpr(
                APPLICANT_ID, f"struct({features_sql}) AS history_{i}"
            ),
            APPLICANT_ID,
            "left",
        )
    flatten_exprs = [f"history_{i}.*" for i in range(len(rollup_dfs))]
    return joined_df.selectExpr(*map(quoted, applications_df.columns), *flatten_exprs)

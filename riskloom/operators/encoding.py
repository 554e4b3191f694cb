"""Label and one-hot encoding of string columns for aggregation and modelling."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import deduplicate_names, safe_name, safe_name_sql
from riskloom.functions.sql_text import (
    array_sql,
    literal,
    quoted,
    inline_structs_sql,
    struct_sql,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.reshaping import (
    aggregate,
    category_counts,
    get_string_columns,
    with_expressions,
)
from riskloom.sources.tables import collect_at_most, create_small_df

# Each category becomes a column. Exceeding this limit indicates a free-text column, which the caller should drop.
MAX_CATEGORIES = 10_000

# Columns with at most this many distinct values, including null, are label-encoded in place.
MAX_LABEL_ENCODED_CATEGORIES = 2

Vocabulary = Mapping[str, Sequence[str | None]]


@dataclass(frozen=True)
class Indicator:
    """A 0/1 column, stored as ``stored_name``, that marks the rows where ``column`` is exactly ``category``."""

    column: str
    category: str
    stored_name: str

    @property
    def encoded_name(self) -> str:
        """The display name for reports. Unlike the stored column name, it always preserves the category verbatim."""
        return f"{self.column}_{self.category}"

    @property
    def expression(self) -> str:
        return f"int({quoted(self.column)} <=> {literal(self.category)})"


def learn_vocabulary(rows: DataFrame) -> Vocabulary:
    """Collect the distinct values of every string column in one pass, sorted by code point with null last."""
    vocabulary = {name: [] for name in get_string_columns(rows)}
    for name, category, _ in collect_at_most(
        category_counts(rows), MAX_CATEGORIES, "categories to encode"
    ):
        vocabulary[name].append(category)
    return {
        name: sorted(values, key=lambda value: (value is None, value))
        for name, values in vocabulary.items()
    }


def build_indicators(
    categories: Sequence[tuple[str, str]], reserved_names: Sequence[str] = ()
) -> list[Indicator]:
    """Build one indicator per (column, category), with sanitised lower-case names. On collision, the first keeps its name."""
    names = deduplicate_names(
        (safe_name(f"{column}_{category}".lower()) for column, category in categories),
        reserved_names,
    )
    return [
        Indicator(column, category, name)
        for (column, category), name in zip(categories, names)
    ]


def non_null_categories(vocabulary: Vocabulary) -> list[tuple[str, str]]:
    """Return every (column, category) pair in the vocabulary, excluding nulls."""
    return [
        (column, value)
        for column, values in vocabulary.items()
        for value in values
        if value is not None
    ]


def with_indicators(rows: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Add the indicators as columns."""
    return with_expressions(
        rows, {indicator.stored_name: indicator.expression for indicator in indicators}
    )


@dataclass(frozen=True)
class CategoryEncoding:
    """A fitted encoding of all string columns, which can be applied to other batch or streaming DataFrames.

    Columns with at most two distinct values, including null, are label-encoded in place as 0 and 1. All others are
    one-hot encoded, with null giving all zeros. Categories not seen during fitting encode as 0 under both methods.
    """

    codes: Vocabulary
    indicators: Sequence[Indicator]

    @classmethod
    def fit(cls, rows: DataFrame) -> "CategoryEncoding":
        """Learn the categories of all string columns in one pass."""
        return cls.of(learn_vocabulary(rows), rows.columns)

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, reserved_names: Sequence[str]
    ) -> "CategoryEncoding":
        """Build an encoding from an existing vocabulary, avoiding the column names in ``reserved_names``."""
        label_vocabulary = {
            name: values
            for name, values in vocabulary.items()
            if len(values) <= MAX_LABEL_ENCODED_CATEGORIES
        }
        one_hot_vocabulary = {
            name: values
            for name, values in vocabulary.items()
            if name not in label_vocabulary
        }
        return cls(
            label_vocabulary,
            build_indicators(non_null_categories(one_hot_vocabulary), reserved_names),
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Label-encode binary columns in place and replace the other string columns with appended indicators."""
        label_encoded_df = with_expressions(
            rows, {name: self._code(name) for name in self.codes}
        )
        return with_indicators(label_encoded_df, self.indicators).drop(
            *self._indicator_counts()
        )

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return the source column, method, encoded name and stored name of each column that :meth:`apply` produces."""
        rows = [(name, "label", name, name) for name in self.codes]
        rows += [
            (item.column, "one_hot", item.encoded_name, item.stored_name)
            for item in self.indicators
        ]
        return create_small_df(
            spark,
            rows,
            "column_name string, method string, encoded_name string, stored_name string",
        )

    def describe_cells(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the sparse form of :meth:`apply`: the label code or active indicator per row and string column."""
        label_structs = [
            struct_sql(
                column_name=literal(name),
                method="'label'",
                encoded_width="1",
                encoded_name=literal(name),
                encoded_value=self._code(name),
            )
            for name in self.codes
        ]
        one_hot_structs = [
            struct_sql(
                column_name=literal(name),
                method="'one_hot'",
                encoded_width=str(width),
                encoded_name=f"concat({literal(name)}, '_', {quoted(name)})",
                encoded_value=f"int({quoted(name)} IS NOT NULL)",
            )
            for name, width in self._indicator_counts().items()
        ]
        return rows.selectExpr(key, inline_structs_sql(label_structs + one_hot_structs))

    def _code(self, name: str) -> str:
        values = self.codes[name]
        return (
            f"int({quoted(name)} <=> {literal(values[1])})" if len(values) > 1 else "0"
        )

    def _indicator_counts(self) -> Counter:
        return Counter(indicator.column for indicator in self.indicators)


def build_indicator_name_report(
    categories_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``safe_name`` and a ``collides`` flag for each ``column_name`` and ``category``.

    Names collide when they are equal ignoring case within a group. There is no limit on the number of categories.
    """
    names_df = (
        categories_df.select(*by, "column_name", "category")
        .selectExpr(
            "*", f"concat(column_name, '_', {safe_name_sql('category')}) AS safe_name"
        )
        .selectExpr("*", "lower(safe_name) AS folded_name")
    )
    collisions_df = aggregate(
        names_df, [*by, "folded_name"], "count(*) > 1 AS collides"
    )
    return join_lookup(names_df, collisions_df, [*by, "folded_name"]).drop(
        "folded_name"
    )


def unseen_category_count_sql(vocabulary: Vocabulary) -> str:
    """Return a SQL expression that counts a row's non-null, out-of-vocabulary string values."""
    unseen_flags = ["0"]
    for name, values in vocabulary.items():
        known_categories = array_sql(
            literal(value) for value in values if value is not None
        )
        unseen_flags.append(
            f"int(array_contains({known_categories}, {quoted(name)}) <=> FALSE)"
        )
    return " + ".join(unseen_flags)

"""Aggregation of history tables to one row per parent key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.numeric import present
from riskloom.functions.sql_text import quoted
from riskloom.operators.ordering import over_clause
from riskloom.operators.reshaping import aggregate, category_counts

Statistics = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Rollup:
    """Specification for a set of aggregate columns named ``<prefix><column>_<statistic>``.

    The supported statistics are ``min``, ``max``, ``mean``, ``sum``, ``var`` (sample variance), ``size`` (row count)
    and ``nunique``. Null and NaN are ignored, and a group with only missing values sums to 0. Infinities propagate,
    and any result they make undefined is null.

    ``segment`` is a SQL predicate that selects the rows to aggregate; a key with no matching rows gets nulls.
    ``count_rows`` adds a ``<prefix>count`` column.
    """

    prefix: str
    statistics: Statistics
    segment: str = "TRUE"
    count_rows: bool = False

    def aggregates(self) -> dict[str, str]:
        """Return the SQL aggregate expression for each output column."""
        aggregates = {
            f"{self.prefix}{column}_{statistic}": self._aggregate(
                quoted(column), statistic
            )
            for column, statistics in self.statistics.items()
            for statistic in statistics
        }
        if self.count_rows:
            aggregates[f"{self.prefix}count"] = self._size()
        return aggregates

    def _aggregate(self, column: str, statistic: str) -> str:
        value = self._in_segment(present(column))
        match statistic:
            case "min" | "max":
                return f"{statistic}({value})"
            case "mean":
                return present(f"avg({value})")
            case "sum":
                return present(
                    f"sum({self._in_segment(f'coalesce({present(column)}, 0D)')})"
                )
            case "var":
                # Merging partial aggregates can give constant values a variance slightly above zero.
                return present(f"var_samp({value}) * int(min({value}) < max({value}))")
            case "size":
                return self._size()
            case "nunique":
                distinct_count = f"count(DISTINCT {self._in_segment(f'IF(isnan({column}), NULL, {column})')})"
                return f"IF({self._size()} > 0, {distinct_count}, NULL)"
        raise ValueError(f"Unknown statistic {statistic!r}.")

    def _size(self) -> str:
        return f"sum({self._in_segment('1L')})"

    def _in_segment(self, value: str) -> str:
        return value if self.segment == "TRUE" else f"IF({self.segment}, {value}, NULL)"


def compute_rollups(df: DataFrame, key: str, *rollups: Rollup) -> DataFrame:
    """Compute the aggregates of all rollups, returning one row per non-null key.

    Segments are conditional aggregates in the same ``groupBy``, so the table is scanned once. Partial aggregation
    before the shuffle prevents keys with very long histories from causing skew.
    """
    aggregates = [
        f"{sql} AS {quoted(name)}"
        for rollup in rollups
        for name, sql in rollup.aggregates().items()
    ]
    return aggregate(df.filter(f"{key} IS NOT NULL"), [key], *aggregates)


def compute_category_shares(df: DataFrame, key: str) -> DataFrame:
    """Compute the ``row_count`` and ``share`` of the key's rows for each key, string column and observed value.

    The long format needs no category vocabulary and omits zero counts. Null values count towards the denominator.
    """
    counts_df = category_counts(df.filter(f"{key} IS NOT NULL"), [key])
    shares_df = counts_df.selectExpr(
        "*", f"row_count / sum(row_count) {over_clause([key, 'column_name'])} AS share"
    )
    return shares_df.filter("category IS NOT NULL")

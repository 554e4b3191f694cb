"""Summary tables for charts: class balance, histograms, binned means, box plots and density curves."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.functions.sql_text import literal, literal_at_sql
from riskloom.operators.ordering import over_clause
from riskloom.operators.quantiles import QUARTILES
from riskloom.operators.reshaping import aggregate, unpivot_by_position
from riskloom.sources.tables import create_small_df

WHISKER_IQR_MULTIPLIER = 1.5

KDE_GRID_POINTS = 200
KDE_GRID_MARGIN = 3

# Series expansion parameters for compute_kde_curves. A value _KERNEL_CUTOFF bandwidths from a grid point contributes
# less than 1e-31 to it, and within the cutoff the relative truncation error is below 1e-12.
_KERNEL_CUTOFF = 12
_CELLS_PER_BANDWIDTH = 8
_SERIES_TERMS = 14


def class_balance(rows: DataFrame, label: str) -> DataFrame:
    """Return each class's ``row_count`` and its ``share`` of the labelled rows."""
    counts_df = aggregate(
        rows.filter(f"{label} IS NOT NULL"), [label], "count(*) AS row_count"
    )
    return counts_df.selectExpr("*", "row_count / sum(row_count) OVER () AS share")


def summarise_groups(
    rows: DataFrame, group_col: str, group_expr: str, values: Sequence, **agg_exprs: str
) -> DataFrame:
    """Return ``row_count`` and the given aggregates for each listed value of ``group_expr``, including empty groups."""
    filtered_df = rows.selectExpr("*", f"{group_expr} AS {group_col}").filter(
        F.col(group_col).isin(*values)
    )
    stats_df = aggregate(
        filtered_df,
        [group_col],
        "count(*) AS row_count",
        *[f"{sql} AS {alias}" for alias, sql in agg_exprs.items()],
    )
    all_groups_df = create_small_df(
        rows.sparkSession,
        [(value,) for value in values],
        f"{group_col} {dict(stats_df.dtypes)[group_col]}",
    )
    return all_groups_df.join(F.broadcast(stats_df), group_col, "left").fillna(
        0, ["row_count"]
    )


def summarise_bins(
    rows: DataFrame, value_expr: str, edges: range, **agg_exprs: str
) -> DataFrame:
    """Apply :func:`summarise_groups` to the bins ``(band_from, band_to]`` defined by equally spaced edges."""
    in_range = f"{value_expr} > {edges[0]} AND {value_expr} <= {edges[-1]}"
    upper_edge = f"IF({in_range}, int({edges[0]} + {edges.step} * ceil(({value_expr} - {edges[0]}) / {edges.step})), NULL)"
    bins_df = summarise_groups(rows, "band_to", upper_edge, edges[1:], **agg_exprs)
    return bins_df.selectExpr(f"band_to - {edges.step} AS band_from", "*")


@dataclass(frozen=True)
class Histogram:
    """Equal-width histogram spec for ``value / unit``. Binning before dividing keeps integers exact at bin edges."""

    name: str
    value: str
    bins: int = 10
    unit: float = 1


def histograms(rows: DataFrame, specs: Sequence[Histogram]) -> DataFrame:
    """Compute all histograms in two passes, including their empty bins.

    Bins span minimum to maximum and include their lower edge; the last also includes the maximum.
    """
    values_df = unpivot_by_position(
        rows, [finite(spec.value) for spec in specs]
    ).filter("value IS NOT NULL")
    unit = literal_at_sql([float(spec.unit) for spec in specs], "position")
    padding = f"IF(min(value) = max(value), {unit} / 2, 0)"
    ranges_df = aggregate(
        values_df,
        ["position"],
        f"min(value) - {padding} AS low",
        f"max(value) - min(value) + 2 * {padding} AS span",
        f"int({literal_at_sql([spec.bins for spec in specs], 'position')}) AS bins",
    )
    binned_df = values_df.join(F.broadcast(ranges_df), "position").selectExpr(
        "position",
        "int(least(floor((value - low) * bins / span) + 1, bins)) AS bin_index",
    )
    counts_df = aggregate(binned_df, ["position", "bin_index"], "count(*) AS row_count")
    all_bins_df = ranges_df.selectExpr("*", "explode(sequence(1, bins)) AS bin_index")
    return all_bins_df.join(
        F.broadcast(counts_df), ["position", "bin_index"], "left"
    ).selectExpr(
        f"{literal_at_sql([spec.name for spec in specs], 'position')} AS histogram",
        "bin_index",
        f"(low * bins + span * (bin_index - 1)) / (bins * {unit}) AS lower_edge",
        f"(low * bins + span * bin_index) / (bins * {unit}) AS upper_edge",
        "coalesce(row_count, 0) AS row_count",
    )


def compute_box_plot_stats(
    stats_df: DataFrame, by: Sequence[str], value_expr: str
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts. Intended for per-column statistics, as each group runs in one task."""
    max_whisker_length = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    quartiles_df = stats_df.selectExpr(
        *by,
        f"double({value_expr}) AS value",
        *[
            f"percentile({value_expr}, {literal(level)}) {over_clause(by)} AS {name}"
            for name, level in QUARTILES.items()
        ],
    ).selectExpr(
        "*",
        f"value BETWEEN q1 - {max_whisker_length} AND q3 + {max_whisker_length} AS inside",
    )
    return aggregate(
        quartiles_df,
        [*by, *QUARTILES],
        "count(value) AS value_count",
        "least(min(IF(inside, value, NULL)), q1) AS whisker_low",
        "greatest(max(IF(inside, value, NULL)), q3) AS whisker_high",
        "count_if(NOT inside) AS outlier_count",
    )


def compute_kde_curves(
    rows: DataFrame,
    features: Mapping[str, str],
    label: str,
    num_points: int = KDE_GRID_POINTS,
) -> DataFrame:
    """Compute the Gaussian kernel density estimate of each feature for labels 0 and 1, using Scott's bandwidth.

    The fast Gauss transform (Greengard and Strain, 1991) uses every value without a cross join to the grid. Values are
    grouped into cells a fraction of a bandwidth wide. Since
    ``exp(-(t - u)^2 / 2) = exp(-t^2 / 2) * sum_k(t^k / k! * u^k * exp(-u^2 / 2))``, a few sums over a cell's offsets
    ``u`` give its total contribution at any distance ``t``.
    """
    curve_keys = ["position", label]
    values_df = unpivot_by_position(
        rows.filter(f"{label} IN (0, 1)"), list(map(finite, features.values())), [label]
    )
    values_df = values_df.filter("value IS NOT NULL")
    curve_params_df = (
        aggregate(
            values_df,
            curve_keys,
            "count(*) AS size",
            "min(value) AS low",
            "max(value) AS high",
            "stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth",
        )
        .filter("low < high AND bandwidth > 0")
        .selectExpr(
            "*",
            f"((high - low) / bandwidth + {2 * KDE_GRID_MARGIN}) / {num_points - 1} AS spacing",
        )
    )

    # From here on, coordinates are in units of bandwidth, relative to the minimum value.
    scaled_value = "(value - low) / bandwidth"
    cell_centre = (
        f"rint({scaled_value} * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH}"
    )
    offsets_df = values_df.join(F.broadcast(curve_params_df), curve_keys).selectExpr(
        *curve_keys,
        "spacing",
        f"{cell_centre} AS centre",
        f"{scaled_value} - {cell_centre} AS u",
    )
    term_indices = range(_SERIES_TERMS)
    cell_sums_df = aggregate(
        offsets_df.selectExpr("*", "exp(-u * u / 2) AS bell"),
        [*curve_keys, "spacing", "centre"],
        *[
            f"sum(bell{' * u' * k}) / {math.factorial(k)} AS term_{k}"
            for k in term_indices
        ],
    )

    first_index = (
        f"greatest(floor((centre + {KDE_GRID_MARGIN - _KERNEL_CUTOFF}) / spacing), 0)"
    )
    last_index = f"least(ceil((centre + {KDE_GRID_MARGIN + _KERNEL_CUTOFF}) / spacing), {num_points - 1})"
    series_expr = reduce(
        lambda acc, k: f"term_{k} + t * ({acc})", reversed(term_indices), "0"
    )
    within_cutoff_df = cell_sums_df.selectExpr(
        "*", f"explode(sequence(int({first_index}), int({last_index}))) AS point_index"
    )
    kernel_sums_df = aggregate(
        within_cutoff_df.selectExpr(
            "*", f"point_index * spacing - {KDE_GRID_MARGIN} - centre AS t"
        ),
        [*curve_keys, "point_index"],
        f"sum(exp(-t * t / 2) * ({series_expr})) / sqrt(2 * pi()) AS mass",
    )
    grid_df = curve_params_df.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point_index"
    )
    return grid_df.join(
        F.broadcast(kernel_sums_df), [*curve_keys, "point_index"], "left"
    ).selectExpr(
        f"{literal_at_sql(features, 'position')} AS feature",
        label,
        "point_index",
        "bandwidth",
        f"low + (point_index * spacing - {KDE_GRID_MARGIN}) * bandwidth AS x",
        "IF(mass / size >= 1e-15D, mass / size / bandwidth, 0D) AS density",
    )

"""Features from an applicant's histories: outside credits, earlier applications, loans, payments and cards.

Each function returns one row per applicant. Without a vocabulary its columns are fixed and building the plan reads
nothing. Given the table's vocabulary, it also adds the share of every category found.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numeric import positive_part, ratio
from riskloom.operators.cleaning import sentinel_to_null, nan_to_null
from riskloom.operators.encoding import (
    Vocabulary,
    build_indicators,
    non_null_categories,
    with_indicators,
)
from riskloom.operators.joins import join_salted_lookup
from riskloom.operators.reshaping import get_numeric_columns, with_expressions
from riskloom.operators.rollup import Rollup, Statistics, compute_rollups
from riskloom.sources.schemas import (
    APPLICANT_ID,
    PREVIOUS_LOAN_ID,
    MISSING_DATE_SENTINEL,
    BUREAU_CREDIT_ID,
)

# The statistics taken of each column. They fix the feature names that registered models are served with.
BUREAU_AGGREGATIONS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
PREVIOUS_APPLICATION_AGGREGATIONS = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
POS_CASH_AGGREGATIONS = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
INSTALLMENT_AGGREGATIONS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}
CREDIT_CARD_AGGREGATIONS = ("min", "max", "mean", "sum", "var")

INSTALLMENT_ROLLUP = Rollup("instal_", INSTALLMENT_AGGREGATIONS, count_rows=True)

# Categories that always get a column, found in the data or not, because reports and served models name them.
BUREAU_STATUS_CATEGORIES = tuple(("status", code) for code in "012345CX")
ACTIVE_CONTRACT_CATEGORIES = (("name_contract_status", "Active"),)
PREVIOUS_APPLICATION_CATEGORIES = (
    ("name_type_suite", "Unaccompanied"),
    ("name_yield_group", "middle"),
)

# The dates of an earlier application that may hold the no-date marker.
LOAN_DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def aggregate_bureau_balance(
    months: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Per outside credit: its first and last reported month, the number of months and the share of each status."""
    months, shares = _one_hot_encode(months, BUREAU_STATUS_CATEGORIES, vocabulary)
    summary = compute_rollups(
        months,
        BUREAU_CREDIT_ID,
        Rollup(
            "", {"months_balance": ("min", "max", "size"), **_mean_aggregations(shares)}
        ),
    )
    return with_expressions(
        summary,
        {
            name: f"bigint({name})"
            for name in ("months_balance_min", "months_balance_max")
        },
    )


def join_bureau_balance_summary(
    credits: DataFrame, month_summary: DataFrame
) -> DataFrame:
    """Every outside credit with its :func:`credit_month_summary`, which is null if it has no months."""
    return join_salted_lookup(credits, month_summary, BUREAU_CREDIT_ID)


def bureau_features(
    credits: DataFrame, month_summary: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Credits held at other lenders: all of them (``buro_``), the active ones and the closed ones.

    With a vocabulary, the monthly status shares are averaged too. Each credit counts once, however long its history.
    """
    credits, shares = _one_hot_encode(credits, (), vocabulary)
    if vocabulary is not None:
        shares += get_numeric_columns(
            month_summary, excluding=(BUREAU_CREDIT_ID, *BUREAU_AGGREGATIONS)
        )
    return compute_rollups(
        join_bureau_balance_summary(credits, month_summary),
        APPLICANT_ID,
        Rollup("buro_", BUREAU_AGGREGATIONS | _mean_aggregations(shares)),
        Rollup("active_", BUREAU_AGGREGATIONS, segment="credit_active = 'Active'"),
        Rollup("closed_", BUREAU_AGGREGATIONS, segment="credit_active = 'Closed'"),
    )


def clean_previous_applications(earlier: DataFrame) -> DataFrame:
    """Blank the no-date marker and add ``app_credit_perc``, the amount asked over the amount granted."""
    cleaned = sentinel_to_null(
        nan_to_null(earlier), LOAN_DATE_COLUMNS, MISSING_DATE_SENTINEL
    )
    return with_expressions(
        cleaned, {"app_credit_perc": ratio("amt_application", "amt_credit")}
    )


def previous_application_features(
    earlier: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Earlier applications at this lender: all of them (``prev_``), the approved ones and the refused ones."""
    earlier, shares = _one_hot_encode(
        clean_previous_applications(earlier),
        PREVIOUS_APPLICATION_CATEGORIES,
        vocabulary,
    )
    return compute_rollups(
        earlier,
        APPLICANT_ID,
        Rollup("prev_", PREVIOUS_APPLICATION_AGGREGATIONS | _mean_aggregations(shares)),
        Rollup(
            "approved_",
            PREVIOUS_APPLICATION_AGGREGATIONS,
            segment="name_contract_status = 'Approved'",
        ),
        Rollup(
            "refused_",
            PREVIOUS_APPLICATION_AGGREGATIONS,
            segment="name_contract_status = 'Refused'",
        ),
    )


def pos_cash_features(
    months: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Monthly records of goods and cash loans: recency, days past due and status shares."""
    months, shares = _one_hot_encode(months, ACTIVE_CONTRACT_CATEGORIES, vocabulary)
    return compute_rollups(
        months,
        APPLICANT_ID,
        Rollup(
            "pos_", POS_CASH_AGGREGATIONS | _mean_aggregations(shares), count_rows=True
        ),
    )


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add the share paid, the shortfall, and the days past due (``dpd``) or before due (``dbd``).

    An instalment without a payment date counts as neither late nor early.
    """
    return with_expressions(
        nan_to_null(payments),
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": "amt_instalment - amt_payment",
            "dpd": positive_part("days_entry_payment - days_instalment"),
            "dbd": positive_part("days_instalment - days_entry_payment"),
        },
    )


def installment_features(payments: DataFrame) -> DataFrame:
    """How instalments are paid: lateness, earliness, underpayment and amounts."""
    return compute_rollups(
        with_payment_features(payments), APPLICANT_ID, INSTALLMENT_ROLLUP
    )


def credit_card_features(
    months: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Five statistics of every numeric column and status indicator, over all the applicant's cards together."""
    months, _ = _one_hot_encode(months, ACTIVE_CONTRACT_CATEGORIES, vocabulary)
    measures = get_numeric_columns(months, excluding=(APPLICANT_ID, PREVIOUS_LOAN_ID))
    return compute_rollups(
        months,
        APPLICANT_ID,
        Rollup(
            "cc_", dict.fromkeys(measures, CREDIT_CARD_AGGREGATIONS), count_rows=True
        ),
    )


def _one_hot_encode(
    rows: DataFrame, fixed: Sequence[tuple[str, str]], vocabulary: Vocabulary | None
) -> tuple[DataFrame, list[str]]:
    """The rows with indicators, and their names. The fixed categories come first, so no lookalike takes their name."""
    categories = list(dict.fromkeys([*fixed, *non_null_categories(vocabulary or {})]))
    indicators = build_indicators(categories, rows.columns)
    return with_indicators(rows, indicators), [
        indicator.stored_name for indicator in indicators
    ]


def _mean_aggregations(names: Sequence[str]) -> Statistics:
    return dict.fromkeys(names, ("mean",))

"""Table schemas and column constants for the lending data."""

APPLICANT_ID = "sk_id_curr"
BUREAU_CREDIT_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, BUREAU_CREDIT_ID, PREVIOUS_LOAN_ID)
LABEL = "target"

# Day offset that the source systems use to represent a missing date.
MISSING_DATE_SENTINEL = 365243


def _columns_with_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


_APPLICATION_COLUMN_TYPES = {
    **_columns_with_type(
        "string",
        """name_contract_type code_gender flag_own_car flag_guarantor name_type_suite name_income_type
        name_education_type name_family_status occupation_type organization_type weekday_appr_process_start
        emergencystate_mode""",
    ),
    **_columns_with_type(
        "bigint",
        """cnt_children days_birth days_employed days_id_publish hour_appr_process_start region_rating_client
        flag_mobil flag_emp_phone flag_document_2 flag_document_3""",
    ),
    **_columns_with_type(
        "double",
        """amt_income_total amt_credit amt_annuity amt_goods_price cnt_fam_members region_population_relative
        days_registration days_last_phone_change own_car_age ext_source_1 ext_source_2 ext_source_3 legacy_score
        totalarea_mode livingarea_avg commonarea_avg obs_30_cnt_social_circle def_30_cnt_social_circle
        amt_req_credit_bureau_year""",
    ),
}

# Column types of the eight loan tables, in column order.
LOAN_TABLE_SCHEMAS = {
    "application_train": {
        APPLICANT_ID: "bigint",
        LABEL: "int",
        **_APPLICATION_COLUMN_TYPES,
    },
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_COLUMN_TYPES},
    "bureau": {
        **_columns_with_type("bigint", "sk_id_bureau sk_id_curr"),
        **_columns_with_type("string", "credit_active credit_currency credit_type"),
        **_columns_with_type(
            "bigint",
            "days_credit credit_day_overdue days_credit_update cnt_credit_prolong",
        ),
        **_columns_with_type(
            "double",
            """days_credit_enddate days_enddate_fact amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt
            amt_credit_sum_limit amt_credit_sum_overdue amt_annuity""",
        ),
    },
    "bureau_balance": {
        **_columns_with_type("bigint", "sk_id_bureau months_balance"),
        "status": "string",
    },
    "previous_application": {
        **_columns_with_type("bigint", "sk_id_prev sk_id_curr"),
        **_columns_with_type(
            "string",
            """name_contract_type name_contract_status name_type_suite name_yield_group name_goods_category
            code_reject_reason flag_last_appl_per_contract""",
        ),
        **_columns_with_type("bigint", "hour_appr_process_start days_decision"),
        **_columns_with_type(
            "double",
            """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price rate_down_payment cnt_payment
            days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination""",
        ),
    },
    "pos_cash_balance": {
        **_columns_with_type("bigint", "sk_id_prev sk_id_curr months_balance"),
        **_columns_with_type("double", "cnt_instalment cnt_instalment_future"),
        "name_contract_status": "string",
        **_columns_with_type("bigint", "sk_dpd sk_dpd_def"),
    },
    "installments_payments": {
        **_columns_with_type(
            "bigint",
            "sk_id_prev sk_id_curr num_instalment_version num_instalment_number",
        ),
        **_columns_with_type(
            "double", "days_instalment days_entry_payment amt_instalment amt_payment"
        ),
    },
    "credit_card_balance": {
        **_columns_with_type("bigint", "sk_id_prev sk_id_curr months_balance"),
        **_columns_with_type(
            "double",
            """amt_balance amt_credit_limit_actual amt_drawings_atm_current amt_drawings_current
            amt_inst_min_regularity amt_payment_current""",
        ),
        "cnt_drawings_current": "bigint",
        "name_contract_status": "string",
        **_columns_with_type("bigint", "sk_dpd sk_dpd_def"),
    },
}

TABLES_WITH_STRING_COLUMNS = tuple(
    name for name, types in LOAN_TABLE_SCHEMAS.items() if "string" in types.values()
)

PAYMENT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in LOAN_TABLE_SCHEMAS["installments_payments"].items()
)

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, payload string"

RUN_SCHEMA = """
    run_id string, experiment string, parent_run_id string, run_name string, start_time timestamp,
    run_status string, params array<struct<name: string, value: string>>,
    metrics array<struct<name: string, value: double>>"""

# Model registry columns other than the model name, version and alias.
MODEL_DEFINITION_SCHEMA = """
    run_id string, model_kind string, threshold double, intercept double,
    features array<struct<
        name: string, source_file: string, description: string, fill: double, mean: double, scale: double,
        weight: double>>,
    nodes array<struct<
        tree: int, node: int, feature: string, split_value: double, left_node: int, right_node: int,
        leaf_value: double, cover: bigint>>,
    categories string"""

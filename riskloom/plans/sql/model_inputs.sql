-- The numeric answers of all applications as doubles, without NaN and the no-date employment marker.
WITH numbers AS (
    SELECT * EXCLUDE (
        name_contract_type, code_gender, flag_own_car, flag_guarantor, name_type_suite, name_income_type,
        name_education_type, name_family_status, occupation_type, organization_type, weekday_appr_process_start,
        emergencystate_mode) REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM {{applications}}
)
SELECT sk_id_curr, target,
       [x FOR x IN [COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE] IF NOT isnan(x)][1] AS '\0'
FROM numbers

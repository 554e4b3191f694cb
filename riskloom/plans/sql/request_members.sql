-- The last value of each name under "features"; one row without a name for a request that has none.
WITH requests AS (
    SELECT DISTINCT request_id, try_cast(payload AS JSON) -> '$.features' AS features FROM scoring_requests
), members AS (
    SELECT request_id, member.key AS name, member.value ->> '$' AS text
    FROM requests, json_each(features) member
    WHERE json_type(features) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
)
SELECT request_id, json_type(features) IS NOT DISTINCT FROM 'OBJECT' AS well_formed, name, text
FROM requests LEFT JOIN members USING (request_id)

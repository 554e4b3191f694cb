WITH measured AS (
    SELECT sk_id_curr, target, name_income_type, ceil(abs(days_birth) / 1825) AS band, feature,
           if(isnan(value), NULL, value) AS value
    FROM {{applications}}
    UNPIVOT INCLUDE NULLS (value FOR feature IN (ext_source_2, ext_source_3, amt_income_total, amt_credit, amt_annuity))
)
SELECT own.sk_id_curr, own.feature, own.value AS own_value, count(peer.value) AS peer_count,
       avg(peer.value) AS peer_mean, avg(peer.target) AS peer_default_rate,
       avg((peer.value < own.value)::INT) AS share_below
FROM (FROM measured WHERE target IS NULL) own
LEFT JOIN (FROM measured WHERE target IS NOT NULL AND value IS NOT NULL) peer
    ON peer.feature = own.feature
    AND peer.name_income_type IS NOT DISTINCT FROM own.name_income_type
    AND peer.band IS NOT DISTINCT FROM own.band
GROUP BY ALL

SELECT anomalous, count(sk_id_curr) AS row_count, count(target) AS labelled_count, 100 * avg(target) AS default_pct
FROM (VALUES (true), (false)) flags(anomalous)
LEFT JOIN {{applications}} ON anomalous = (days_employed IS NOT DISTINCT FROM 365243)
GROUP BY anomalous

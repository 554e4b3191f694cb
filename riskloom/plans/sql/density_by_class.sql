WITH measured AS (
    SELECT *
    FROM (SELECT target, days_birth / 365 AS age_years,
                 COLUMNS('^(ext_source_.*|.*_percent|income_per_person|payment_rate)$')
          FROM {{application_features}} WHERE target IS NOT NULL)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
    WHERE isfinite(value)
), curves AS (
    SELECT feature, target, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM measured
    GROUP BY feature, target
    HAVING low < high
), points AS (
    SELECT *, low - 3 * bandwidth + point_index * (high - low + 6 * bandwidth) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_index FROM curves)
), heights AS (
    SELECT feature, target, point_index, bandwidth, x,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / sqrt(2 * pi()) AS height
    FROM points JOIN measured USING (feature, target)
    GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-15, 0, height / bandwidth) AS density FROM heights

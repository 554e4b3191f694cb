WITH rates AS (
    SELECT unnest(if(kept, ['all', 'filtered'], ['all'])) AS stage, missing_pct AS rate FROM {{drop_sparse_columns}}
), boxes AS (
    SELECT stage, quantile_cont(rate, 0.25) AS q1, median(rate) AS median_pct, quantile_cont(rate, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-12 AS lower_fence, q3 + 1.5 * (q3 - q1) + 1e-12 AS upper_fence
    FROM rates
    GROUP BY stage
)
SELECT stage, count(*) AS feature_count, q1, median_pct, q3,
       least(min(rate) FILTER (rate >= lower_fence), q1) AS whisker_low,
       greatest(max(rate) FILTER (rate <= upper_fence), q3) AS whisker_high,
       count(*) FILTER (rate NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM rates JOIN boxes USING (stage)
GROUP BY stage, q1, median_pct, q3

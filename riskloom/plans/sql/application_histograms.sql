-- Lengths are in half days, so that widening a single value by half a unit stays in whole numbers.
WITH measured AS (
    SELECT unnest(['age_10', 'age_25', 'employed_raw', 'employed_clean']) AS histogram,
           unnest([10, 25, 10, 10]) AS bins,
           unnest([365, 365, 1, 1]) AS unit,
           2 * unnest([abs(days_birth), abs(days_birth), days_employed, nullif(days_employed, 365243)]) AS value
    FROM {{applications}}
), spans AS (
    SELECT histogram, bins, unit, if(min(value) = max(value), unit, 0) AS padding,
           min(value) - padding AS low, max(value) + padding - low AS span
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY histogram, bins, unit
), every_bin AS (
    SELECT *, unnest(range(1, bins + 1))::INT AS bin_index FROM spans
)
SELECT b.histogram, bin_index,
       (low + span * (bin_index - 1) / b.bins) / (2 * b.unit) AS lower_edge,
       (low + span * bin_index / b.bins) / (2 * b.unit) AS upper_edge,
       count(value) AS row_count
FROM every_bin b
LEFT JOIN measured m ON m.histogram = b.histogram AND least((value - low) * b.bins // span + 1, b.bins) = bin_index
GROUP BY ALL

SELECT anchor, feature,
       (row_number() OVER (PARTITION BY anchor ORDER BY round(abs(correlation), 9) DESC, feature))::INT
           AS list_position,
       pair_count, abs(correlation) AS abs_correlation
FROM (SELECT *, unnest([feature_1, feature_2]) AS anchor, unnest([feature_2, feature_1]) AS feature
      FROM {{correlation_matrix}})
WHERE anchor IN ('ext_source_1', 'ext_source_2', 'ext_source_3') AND abs(correlation) > 0.2

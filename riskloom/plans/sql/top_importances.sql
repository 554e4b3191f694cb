SELECT feature, (row_number() OVER (ORDER BY mean_importance DESC, feature))::INT AS list_position, mean_importance
FROM {{mean_split_counts}}
QUALIFY list_position <= 40

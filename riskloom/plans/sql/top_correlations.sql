SELECT side,
       (row_number() OVER (
           PARTITION BY side ORDER BY if(side = 'highest', -1, 1) * round(correlation, 9), feature
       ))::INT AS list_position,
       feature, correlation
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM {{target_correlation}} WHERE correlation IS NOT NULL)
QUALIFY list_position <= 15

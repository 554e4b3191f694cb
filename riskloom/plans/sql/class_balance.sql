SELECT target, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share FROM application_train GROUP BY target

SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, outcome,
       count(DISTINCT request_id) AS request_count, count(*) AS delivery_count
FROM scoring_requests JOIN {{validate_requests}} USING (request_id)
GROUP BY ALL

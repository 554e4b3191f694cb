SELECT age_from::INT AS age_from, (age_from + 5)::INT AS age_to, count(sk_id_curr) AS row_count,
       avg(abs(days_birth) / 365) AS mean_age, avg(abs(days_birth)) AS mean_days_birth, avg(target) AS default_rate
FROM range(20, 70, 5) bands(age_from)
LEFT JOIN {{applications}} ON abs(days_birth) > 365 * age_from AND abs(days_birth) <= 365 * (age_from + 5)
GROUP BY bands.age_from

SELECT d.lesson_date AS as_of_date, h.student, CAST(count(*) AS BIGINT) AS hero_count
FROM (SELECT DISTINCT lesson_date FROM classified WHERE lesson_date >= DATE '2026-01-01') d
JOIN kept h ON h.status = 'hero' AND h.lesson_date >= DATE '2026-01-01' AND h.lesson_date <= d.lesson_date
GROUP BY ALL

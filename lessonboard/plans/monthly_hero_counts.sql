SELECT CAST(date_trunc('month', lesson_date) AS DATE) AS month, student,
    CAST(count(*) AS BIGINT) AS hero_count
FROM kept WHERE status = 'hero'
GROUP BY ALL

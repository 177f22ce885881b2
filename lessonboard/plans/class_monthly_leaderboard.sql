, counts AS (
    SELECT CAST(date_trunc('month', lesson_date) AS DATE) AS month, class_code, student, count(*) AS hero_count
    FROM kept WHERE status = 'hero' GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY month, class_code ORDER BY hero_count DESC, student) AS position
    FROM counts QUALIFY position <= 5
)
SELECT month, class_code, CAST(position AS INTEGER) AS position, student, CAST(hero_count AS BIGINT) AS hero_count,
    CAST(rank() OVER (PARTITION BY month, class_code ORDER BY hero_count DESC) AS INTEGER) AS rank,
    ['S', 'A', 'B', 'C', 'D'][rank() OVER (PARTITION BY month, class_code ORDER BY hero_count DESC)] AS tier,
    hero_count * 100.0 / max(hero_count) OVER (PARTITION BY month, class_code) AS pct
FROM top

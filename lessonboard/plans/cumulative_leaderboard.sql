, counts AS (
    SELECT d.lesson_date AS as_of_date, h.student, count(*) AS hero_count
    FROM (SELECT DISTINCT lesson_date FROM classified WHERE lesson_date >= DATE '2026-01-01') d
    JOIN kept h ON h.status = 'hero' AND h.lesson_date >= DATE '2026-01-01' AND h.lesson_date <= d.lesson_date
    GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY as_of_date ORDER BY hero_count DESC, student) AS position
    FROM counts QUALIFY position <= 5
)
SELECT as_of_date, CAST(position AS INTEGER) AS position, student, CAST(hero_count AS BIGINT) AS hero_count,
    CAST(rank() OVER (PARTITION BY as_of_date ORDER BY hero_count DESC) AS INTEGER) AS rank,
    ['S', 'A', 'B', 'C', 'D'][rank() OVER (PARTITION BY as_of_date ORDER BY hero_count DESC)] AS tier,
    hero_count * 100.0 / max(hero_count) OVER (PARTITION BY as_of_date) AS pct
FROM top

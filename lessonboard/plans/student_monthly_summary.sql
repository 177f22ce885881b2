SELECT student, CAST(date_trunc('month', lesson_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS lessons,
    CAST(count(*) FILTER (WHERE status = 'hero') AS BIGINT) AS hero,
    CAST(count(*) FILTER (WHERE status = 'villain') AS BIGINT) AS villain,
    CAST(count(*) FILTER (WHERE status = 'normal') AS BIGINT) AS normal,
    CAST(count(*) FILTER (WHERE status = 'comprehensive') AS BIGINT) AS comprehensive,
    CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
    CAST(count(*) FILTER (WHERE status = 'absent') AS BIGINT) AS absent,
    CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late
FROM classified
GROUP BY ALL

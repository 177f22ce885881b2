SELECT k.lesson_date,
    CAST(count(*) FILTER (WHERE status = 'hero') AS BIGINT) AS hero,
    CAST(count(*) FILTER (WHERE status = 'villain') AS BIGINT) AS villain,
    CAST(count(*) FILTER (WHERE status = 'normal') AS BIGINT) AS normal,
    CAST(count(*) FILTER (WHERE status = 'comprehensive') AS BIGINT) AS comprehensive,
    CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
    CAST(count(*) FILTER (WHERE status = 'absent') AS BIGINT) AS absent,
    CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late,
    CAST(count(*) FILTER (WHERE status = 'normal' AND NOT retest) AS BIGINT) AS pass,
    CAST(count(*) FILTER (WHERE status = 'normal' AND retest) AS BIGINT) AS retest,
    CAST(COALESCE(any_value(x.n), 0) AS BIGINT) AS excluded
FROM kept k
LEFT JOIN (
    SELECT lesson_date, count(DISTINCT student) AS n
    FROM classified WHERE student IN (SELECT student FROM excluded)
    GROUP BY lesson_date
) x ON x.lesson_date = k.lesson_date
GROUP BY k.lesson_date

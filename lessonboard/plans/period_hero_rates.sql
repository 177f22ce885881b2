, periods AS (
    SELECT student, 'since_2026' AS period, DATE '2026-01-01' AS start_date, DATE '2026-03-15' AS end_date
    FROM (SELECT DISTINCT student FROM classified)
    UNION ALL SELECT student, 'last_60', DATE '2026-03-15' - 60, DATE '2026-03-15' FROM (SELECT DISTINCT student FROM classified)
    UNION ALL SELECT student, 'last_90', DATE '2026-03-15' - 90, DATE '2026-03-15' FROM (SELECT DISTINCT student FROM classified)
    UNION ALL SELECT student, 'last_180', DATE '2026-03-15' - 180, DATE '2026-03-15' FROM (SELECT DISTINCT student FROM classified)
    UNION ALL SELECT student, 'all', min(lesson_date), DATE '2026-03-15' FROM classified GROUP BY student
    UNION ALL SELECT DISTINCT student, strftime(lesson_date, '%Y-%m'),
        CAST(date_trunc('month', lesson_date) AS DATE), last_day(lesson_date) FROM classified
), counted AS (
    SELECT p.student, p.period, p.start_date, p.end_date,
        CAST(count(*) AS BIGINT) AS lessons,
        CAST(count(*) FILTER (WHERE c.attendance IS NOT DISTINCT FROM '결석') AS BIGINT) AS absent,
        CAST(count(*) FILTER (WHERE c.is_late) AS BIGINT) AS late,
        CAST(count(*) FILTER (WHERE c.status = 'hero') AS BIGINT) AS heroes
    FROM periods p JOIN classified c
      ON c.student = p.student AND c.lesson_date BETWEEN p.start_date AND p.end_date
    GROUP BY ALL
)
SELECT student, period, start_date, end_date, lessons, absent, late, lessons - absent AS attended, heroes,
    hero_rate, CAST(round_even(hero_rate, 0) AS BIGINT) AS hero_rate_rounded
FROM (SELECT *, CASE WHEN lessons - absent > 0 THEN heroes / (lessons - absent) * 100.0 ELSE 0.0 END AS hero_rate
      FROM counted)

, results AS (
    SELECT student, subject, lesson_date,
        CASE WHEN status = 'comprehensive' THEN 'ungraded' WHEN score >= cut THEN 'pass' ELSE 'fail' END AS result
    FROM (
        SELECT *, 'vocab' AS subject, 94 AS cut, vocab AS score FROM classified
        UNION ALL SELECT *, 'spell', 90, spell FROM classified
        UNION ALL SELECT *, 'reading', 80, reading FROM classified
    )
    WHERE status NOT IN ('pending', 'absent') AND score IS NOT NULL
),
retests AS (
    SELECT source_rank, row_no, 'vocab' AS subject, lesson_date, student FROM kept WHERE retest AND (vocab IS NULL OR vocab < 94)
    UNION ALL SELECT source_rank, row_no, 'spell', lesson_date, student FROM kept WHERE retest AND (spell IS NULL OR spell < 90)
    UNION ALL SELECT source_rank, row_no, 'reading', lesson_date, student FROM kept WHERE retest AND (reading IS NULL OR reading < 80)
),
passes AS (
    SELECT r.student, r.subject, r.lesson_date, min(p.lesson_date) AS cleared_on
    FROM (SELECT DISTINCT student, subject, lesson_date FROM retests) r
    LEFT JOIN results p ON p.student = r.student AND p.subject = r.subject AND p.lesson_date > r.lesson_date AND p.result = 'pass'
    GROUP BY ALL
),
cleared AS (
    SELECT r.student, r.subject, r.lesson_date, r.cleared_on, count(f.student) AS failed_since
    FROM passes r
    LEFT JOIN results f ON f.student = r.student AND f.subject = r.subject AND f.lesson_date > r.lesson_date
        AND f.result = 'fail' AND (r.cleared_on IS NULL OR f.lesson_date < r.cleared_on)
    GROUP BY ALL
)
SELECT source_rank, row_no, subject, lesson_date, student, cleared_on, failed_since
FROM retests JOIN cleared USING (student, subject, lesson_date)

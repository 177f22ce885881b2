SELECT student,
    CAST(row_number() OVER (PARTITION BY student ORDER BY lesson_date, source_rank, row_no) AS INTEGER) AS position,
    lesson_date, source_rank, row_no, status,
    strftime(lesson_date, '%-m/%-d') || CASE WHEN is_late THEN ' ⏰' ELSE '' END AS label
FROM classified
WHERE lesson_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-15'

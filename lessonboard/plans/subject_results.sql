SELECT source_rank, row_no, lesson_date, student, subject, cut, score,
    CAST(trunc(score) AS INTEGER) AS score_int,
    CASE WHEN status = 'comprehensive' THEN 'ungraded' WHEN score >= cut THEN 'pass' ELSE 'fail' END AS result
FROM (
    SELECT *, 'vocab' AS subject, 94 AS cut, vocab AS score FROM classified
    UNION ALL SELECT *, 'spell', 90, spell FROM classified
    UNION ALL SELECT *, 'reading', 80, reading FROM classified
    UNION ALL SELECT *, 'grammar', 80, grammar FROM classified
)
WHERE status NOT IN ('pending', 'absent') AND score IS NOT NULL

SELECT k.lesson_date, k.source_rank, k.row_no, k.student,
    m.masked || CASE WHEN k.is_late THEN ' ⏰' ELSE '' END AS label
FROM kept k JOIN masks m USING (student)
WHERE k.status = 'pending'

SELECT k.lesson_date,
    CAST(row_number() OVER (
        PARTITION BY k.lesson_date
        ORDER BY list_position(['hero', 'comprehensive', 'normal', 'villain', 'pending', 'absent'], k.status),
                 c.class_order NULLS LAST, k.student, k.source_rank, k.row_no) AS INTEGER) AS position,
    k.source_rank, k.row_no, k.student, k.status, CAST(c.class_order AS INTEGER) AS class_order,
    m.masked || CASE WHEN k.is_late THEN ' ⏰' ELSE '' END AS label
FROM kept k
LEFT JOIN class_orders c ON c.class_code = k.class_code
JOIN masks m USING (student)

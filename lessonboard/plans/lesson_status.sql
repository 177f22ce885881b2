SELECT source_rank, row_no, lesson_date, student, is_late, is_comprehensive, status, retest
FROM classified

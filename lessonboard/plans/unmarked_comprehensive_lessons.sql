SELECT lesson_date, source_rank, row_no, student, exam_type, status
FROM classified
WHERE scheduled AND NOT marked

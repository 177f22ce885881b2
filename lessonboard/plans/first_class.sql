SELECT student, arg_min_null(class_code, (source_rank, row_no)) AS class_code
FROM prepared GROUP BY student

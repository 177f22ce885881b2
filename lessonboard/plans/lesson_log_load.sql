SELECT source_rank, row_no, lesson_date, student, class_code, attendance,
       vocab, spell, reading, grammar, exam_type, hw_context, hw_reading, hw_grammar,
       is_late, is_comprehensive, status, retest
FROM classified

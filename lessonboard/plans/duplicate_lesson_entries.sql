SELECT lesson_date, student, CAST(count(*) AS BIGINT) AS rows,
    count(DISTINCT source_rank) = 2 AS in_both_tabs,
    count(DISTINCT (class_code, attendance, vocab, spell, reading, grammar, exam_type,
                    hw_context, hw_reading, hw_grammar, is_late, is_comprehensive, status, retest)) = 1 AS identical
FROM classified
GROUP BY lesson_date, student
HAVING count(*) >= 2

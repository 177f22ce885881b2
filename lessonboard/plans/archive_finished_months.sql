, finished AS (
    SELECT source_rank, row_no, lesson_date, student, class_code, attendance, vocab, spell, reading, grammar, exam_type
    FROM prepared WHERE lesson_date < DATE '2026-03-01'
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_rank, lesson_date, student, class_code, attendance, vocab, spell, reading, grammar, exam_type
        ORDER BY row_no) AS place
    FROM finished
),
moved AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) AS position
    FROM numbered l
    WHERE source_rank = 1 AND NOT EXISTS (
        SELECT 1 FROM numbered a
        WHERE a.source_rank = 0 AND a.place = l.place AND a.lesson_date = l.lesson_date AND a.student = l.student
          AND a.class_code IS NOT DISTINCT FROM l.class_code AND a.attendance IS NOT DISTINCT FROM l.attendance
          AND a.vocab IS NOT DISTINCT FROM l.vocab AND a.spell IS NOT DISTINCT FROM l.spell
          AND a.reading IS NOT DISTINCT FROM l.reading AND a.grammar IS NOT DISTINCT FROM l.grammar
          AND a.exam_type IS NOT DISTINCT FROM l.exam_type)
)
SELECT row_no, CAST(NULL AS BIGINT) AS live_row_no, lesson_date, student, class_code, attendance, vocab, spell, reading,
    grammar, exam_type, CAST(NULL AS VARCHAR) AS hw_context, CAST(NULL AS VARCHAR) AS hw_reading, CAST(NULL AS VARCHAR) AS hw_grammar
FROM lesson_archive
UNION ALL
SELECT (SELECT COALESCE(max(row_no), 0) FROM lesson_archive) + position, row_no, lesson_date, student, class_code, attendance,
    vocab, spell, reading, grammar, exam_type, hw_context, hw_reading, hw_grammar
FROM live_tab JOIN moved USING (row_no)

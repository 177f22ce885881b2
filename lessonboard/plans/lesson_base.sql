-- Shared steps: stack both lesson tabs, type every cell, drop undated or
-- nameless rows, type the schedule, flag comprehensive exams and judge rows.
-- Stripping removes leading and trailing Unicode white space.
WITH
live_tab AS (
    SELECT * FROM lesson_live
),
stacked AS (
    SELECT 0 AS source_rank, row_no, lesson_date AS raw_date, student AS raw_student,
           class_code, attendance, vocab AS raw_vocab, spell AS raw_spell,
           reading AS raw_reading, grammar AS raw_grammar, exam_type,
           CAST(NULL AS VARCHAR) AS hw_context, CAST(NULL AS VARCHAR) AS hw_reading,
           CAST(NULL AS VARCHAR) AS hw_grammar
    FROM lesson_archive
    UNION ALL
    SELECT 1, row_no, lesson_date, student, class_code, attendance, vocab, spell,
           reading, grammar, exam_type, hw_context, hw_reading, hw_grammar
    FROM live_tab
),
stripped AS (
    SELECT *,
        regexp_replace(raw_date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS date_text,
        regexp_replace(raw_student, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS name_text,
        regexp_replace(raw_vocab, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS vocab_text,
        regexp_replace(raw_spell, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS spell_text,
        regexp_replace(raw_reading, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS reading_text,
        regexp_replace(raw_grammar, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS grammar_text
    FROM stacked
),
dated AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              OR regexp_full_match(date_text, '[0-9]{4}\. [0-9]{1,2}\. [0-9]{1,2}')
              OR regexp_full_match(date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
              OR regexp_full_match(date_text, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN CAST(try_strptime(
                    regexp_extract(date_text, '^([0-9]{4})', 1) || '-'
                    || lpad(regexp_extract(date_text, '^[0-9]{4}[^0-9]+([0-9]+)', 1), 2, '0') || '-'
                    || lpad(regexp_extract(date_text, '([0-9]+)$', 1), 2, '0'),
                    '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date_text, '[0-9]{1,7}')
             AND CAST(date_text AS INTEGER) BETWEEN 1 AND 2958465
            THEN DATE '1899-12-30' + CAST(date_text AS INTEGER)
        END AS lesson_date
    FROM stripped
),
lesson_rows AS (
    SELECT source_rank, row_no, raw_date, lesson_date, name_text AS student,
        NULLIF(class_code, '') AS class_code,
        NULLIF(attendance, '') AS attendance,
        CASE WHEN regexp_full_match(vocab_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(vocab_text AS DOUBLE) END AS vocab,
        CASE WHEN regexp_full_match(spell_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(spell_text AS DOUBLE) END AS spell,
        CASE WHEN regexp_full_match(reading_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(reading_text AS DOUBLE) END AS reading,
        CASE WHEN regexp_full_match(grammar_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(grammar_text AS DOUBLE) END AS grammar,
        NULLIF(exam_type, '') AS exam_type,
        NULLIF(hw_context, '') AS hw_context,
        NULLIF(hw_reading, '') AS hw_reading,
        NULLIF(hw_grammar, '') AS hw_grammar,
        CASE
            WHEN date_text IS NULL OR date_text IN ('', 'nan', 'None') THEN 'no_date'
            WHEN lesson_date IS NULL THEN 'bad_date'
            WHEN name_text IS NULL OR name_text = '' THEN 'no_student'
        END AS reason
    FROM dated
),
prepared AS (
    SELECT * EXCLUDE (raw_date, reason) FROM lesson_rows WHERE reason IS NULL
),
schedule_text AS (
    SELECT row_no,
        regexp_replace(student_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS name_text,
        regexp_replace(test_date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS date_text,
        regexp_replace(range_start, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS start_text,
        regexp_replace(range_end, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS end_text,
        regexp_replace(book_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS book_name,
        regexp_replace(options, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS options
    FROM test_schedule
),
schedule AS (
    SELECT row_no,
        NULLIF(name_text, '') AS student,
        CASE
            WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              OR regexp_full_match(date_text, '[0-9]{4}\. [0-9]{1,2}\. [0-9]{1,2}')
              OR regexp_full_match(date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
              OR regexp_full_match(date_text, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN CAST(try_strptime(
                    regexp_extract(date_text, '^([0-9]{4})', 1) || '-'
                    || lpad(regexp_extract(date_text, '^[0-9]{4}[^0-9]+([0-9]+)', 1), 2, '0') || '-'
                    || lpad(regexp_extract(date_text, '([0-9]+)$', 1), 2, '0'),
                    '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date_text, '[0-9]{1,7}')
             AND CAST(date_text AS INTEGER) BETWEEN 1 AND 2958465
            THEN DATE '1899-12-30' + CAST(date_text AS INTEGER)
        END AS test_date,
        CASE WHEN regexp_full_match(start_text, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(CAST(start_text AS DOUBLE)) AS BIGINT) END AS range_start,
        CASE WHEN regexp_full_match(end_text, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(CAST(end_text AS DOUBLE)) AS BIGINT) END AS range_end,
        book_name,
        options,
        COALESCE(regexp_full_match(start_text, '[+-]?[0-9]+(\.[0-9]+)?')
             AND regexp_full_match(end_text, '[+-]?[0-9]+(\.[0-9]+)?'), false) AS has_range
    FROM schedule_text
),
comp_keys AS (
    SELECT DISTINCT test_date, student
    FROM schedule
    WHERE student IS NOT NULL AND test_date IS NOT NULL
      AND range_end - range_start + 1 >= 10
),
flagged AS (
    SELECT p.*,
        EXISTS (SELECT 1 FROM comp_keys k
                WHERE k.test_date = p.lesson_date AND k.student = p.student) AS scheduled,
        COALESCE(regexp_replace(p.exam_type, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') = '총괄', false) AS marked
    FROM prepared p
),
judged AS (
    SELECT *,
        scheduled OR marked AS is_comprehensive,
        attendance IS NOT DISTINCT FROM '지각' AS is_late,
        CASE
            WHEN attendance IS NOT DISTINCT FROM '결석' THEN 'absent'
            WHEN vocab IS NULL AND spell IS NULL AND reading IS NULL THEN 'pending'
            WHEN scheduled OR marked THEN 'comprehensive'
            WHEN vocab BETWEEN 99.9 AND 100.1 AND spell >= 94.9
                 AND (reading IS NULL OR reading >= 79.9) THEN 'hero'
            WHEN vocab < 80 OR spell < 60
                 OR CAST(COALESCE(vocab < 94, false) AS INTEGER)
                  + CAST(COALESCE(spell < 90, false) AS INTEGER)
                  + CAST(COALESCE(reading < 80, false) AS INTEGER) >= 2 THEN 'villain'
            ELSE 'normal'
        END AS status
    FROM flagged
),
classified AS (
    SELECT *,
        CASE WHEN status = 'normal'
             THEN NOT COALESCE(vocab >= 94 AND spell >= 90 AND reading >= 80, false) END AS retest
    FROM judged
),
excluded AS (
    SELECT DISTINCT regexp_replace(student, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS student
    FROM excluded_students
),
kept AS (
    SELECT * FROM classified WHERE student NOT IN (SELECT student FROM excluded)
),
vocab_book_names AS (
    SELECT DISTINCT s.book_name
    FROM schedule s JOIN vocab_levels v ON contains(s.book_name, v.book_key)
),
book_resolution AS (
    SELECT b.book_name, b.options,
        CASE
            WHEN b.book_name = '고등기본' AND COALESCE(contains(b.options, '파생어'), false) THEN '고등기본(파생어)'
            WHEN bool_or(b.book_name = v.book_key) THEN b.book_name
            ELSE arg_min(v.book_key, v.level_rank)
        END AS book_key
    FROM (SELECT DISTINCT book_name, options FROM schedule WHERE book_name IS NOT NULL) b
    JOIN vocab_levels v ON contains(b.book_name, v.book_key)
    GROUP BY b.book_name, b.options
),
latest_book AS (
    SELECT student, row_no, test_date, book_name, options
    FROM (
        SELECT s.*, row_number() OVER (PARTITION BY student ORDER BY test_date DESC, row_no) AS rn
        FROM schedule s
        WHERE student IS NOT NULL AND test_date IS NOT NULL
          AND book_name IN (SELECT book_name FROM vocab_book_names)
          AND student IN (SELECT student FROM prepared)
    ) WHERE rn = 1
),
held_levels AS (
    SELECT l.student, r.book_key, CAST(v.level_rank AS INTEGER) AS level_rank, v.level
    FROM latest_book l
    JOIN book_resolution r ON l.book_name = r.book_name AND l.options IS NOT DISTINCT FROM r.options
    JOIN vocab_levels v ON v.book_key = r.book_key
),
masks AS (
    SELECT student,
        CASE
            WHEN length(student) <= 1 THEN student
            WHEN length(student) = 2 THEN left(student, 1) || '□'
            ELSE left(student, 1) || repeat('□', length(student) - 2) || right(student, 1)
        END AS masked
    FROM (SELECT DISTINCT student FROM prepared)
)

SELECT source_rank, row_no, subject, raw
FROM (
    SELECT source_rank, row_no, 'vocab' AS subject, raw_vocab AS raw, vocab_text AS t FROM stripped
    UNION ALL SELECT source_rank, row_no, 'spell', raw_spell, spell_text FROM stripped
    UNION ALL SELECT source_rank, row_no, 'reading', raw_reading, reading_text FROM stripped
    UNION ALL SELECT source_rank, row_no, 'grammar', raw_grammar, grammar_text FROM stripped
)
WHERE t IS NOT NULL AND t <> '' AND NOT regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')

SELECT source_rank, row_no, reason, raw_date FROM lesson_rows WHERE reason IS NOT NULL

SELECT source_rank, row_no, scheduled, marked, is_comprehensive FROM classified

SELECT row_no, student, test_date, range_start, range_end, book_name, options FROM schedule

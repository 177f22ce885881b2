SELECT student, row_no, test_date, book_name, options FROM latest_book

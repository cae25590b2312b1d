SELECT row_number() OVER (ORDER BY row_no) AS book_id, row_no, source_id FROM books

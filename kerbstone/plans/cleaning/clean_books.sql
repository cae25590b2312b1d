SELECT row_number() OVER (ORDER BY row_no) AS book_id, row_no, @spelt(title) AS title, @spelt(isbn) AS isbn, page_count,
       @spelt(pub_info) AS pub_info, @spelt(pub_status) AS pub_status, @spelt(authors) AS authors,
       @spelt(categories) AS categories, @spelt(long_description) AS long_description
FROM (SELECT * EXCLUDE (page_count)
               REPLACE (json_merge_patch('{}', to_json(pub_info))::VARCHAR AS pub_info,
                        to_json(authors)::VARCHAR AS authors, to_json(categories)::VARCHAR AS categories)
      FROM books)
JOIN (@filled_page_counts) USING (row_no)

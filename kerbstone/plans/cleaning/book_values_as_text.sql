SELECT row_no, page_count::VARCHAR AS page_count, json_merge_patch('{}', to_json(pub_info))::VARCHAR AS pub_info,
       to_json(authors)::VARCHAR AS authors, to_json(categories)::VARCHAR AS categories
FROM books

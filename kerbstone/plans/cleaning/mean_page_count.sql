SELECT avg(page_count) AS mean_page_count, count(*) AS n_known FROM books WHERE page_count <> 0

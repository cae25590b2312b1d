WITH once AS (
         SELECT * FROM books QUALIFY source_id IS NULL OR row_number() OVER (PARTITION BY source_id ORDER BY row_no) = 1
     ),
     tidy AS (
         SELECT CASE WHEN page_count = 0 THEN trunc(avg(nullif(page_count, 0)) OVER ()) ELSE page_count END AS pages,
                list_distinct([@filled(name) FOR name IN authors]) AS authors,
                list_distinct([@filled(name) FOR name IN categories]) AS categories
         FROM once
     ),
     credits AS (SELECT unnest(authors) AS author, pages, categories FROM tidy),
     favourites AS (
         SELECT author, first(category ORDER BY n DESC, category) AS top_category
         FROM (SELECT author, category, count(*) AS n FROM (SELECT author, unnest(categories) AS category FROM credits)
               GROUP BY ALL)
         GROUP BY author
     )
SELECT author, count(*) AS n_books, coalesce(sum(pages) FILTER (pages > 0), 0)::BIGINT AS total_pages, top_category
FROM credits
LEFT JOIN favourites USING (author)
GROUP BY author, top_category

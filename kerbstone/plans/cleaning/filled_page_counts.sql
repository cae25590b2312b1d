SELECT row_no,
       CASE WHEN page_count = 0 THEN coalesce(trunc(avg(nullif(page_count, 0)) OVER ())::BIGINT, 0)
            ELSE page_count END AS page_count
FROM books

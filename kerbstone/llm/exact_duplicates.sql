SELECT doc_id, first(doc_id) OVER by_rank AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_rank = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW by_rank AS (PARTITION BY content ORDER BY n_code_points DESC, doc_id)

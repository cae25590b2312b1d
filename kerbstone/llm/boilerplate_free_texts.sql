WITH pages AS (
         SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS n_pages
         FROM documents
     ),
     lines AS (
         SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
         FROM (SELECT doc_id, source, n_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
     ),
     judged AS (
         SELECT *, trimmed <> '' AND n_with_line >= 5 AND n_with_line / n_pages > 0.02 AS removed
         FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS n_with_line FROM lines)
     ),
     rebuilt AS (
         SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
                count(*) FILTER (removed) AS n_removed
         FROM judged
         GROUP BY doc_id
     )
SELECT doc_id, source, text, coalesce(n_removed, 0) AS n_lines_removed
FROM pages
LEFT JOIN rebuilt USING (doc_id)

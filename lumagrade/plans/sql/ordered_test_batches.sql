-- The test manifest in batches of 16.
SELECT position // 16 AS batch_no, count(*)::INTEGER AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    string_agg(coalesce(id_code, ''), ',' ORDER BY row_no) AS id_codes
FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position FROM test_manifest)
GROUP BY batch_no

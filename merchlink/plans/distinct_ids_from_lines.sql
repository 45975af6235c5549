-- Distinct id texts (before a token's first comma) with their mention counts.
WITH t AS (SELECT unnest(regexp_split_to_array(line, '[ \t]+')) AS token FROM review_id_lines)
SELECT split_part(token, ',', 1) AS id, count(*)::BIGINT AS n_mentions
FROM t WHERE token <> '' AND split_part(token, ',', 1) <> '' GROUP BY 1

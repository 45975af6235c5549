-- Merchant rows whose rec_id is named (as an integer) in reviewers' id lists.
WITH t AS (SELECT unnest(regexp_split_to_array(line, '[ \t]+')) AS token FROM review_id_lines),
ids AS (
  SELECT DISTINCT TRY_CAST(split_part(token, ',', 1) AS BIGINT) AS id FROM t
  WHERE regexp_full_match(split_part(token, ',', 1), '[+-]?[0-9]+')
)
SELECT * FROM merchant_records WHERE rec_id IN (SELECT id FROM ids WHERE id IS NOT NULL)

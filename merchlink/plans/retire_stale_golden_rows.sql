-- Golden rows except those whose place's latest readable detail answer is NOT_FOUND.
WITH answers AS (
  SELECT place_id, json_extract_string(details_json, '$.status') AS status,
         row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, details_json DESC) AS n
  FROM place_details WHERE json_valid(details_json)
)
SELECT * FROM golden_copy
WHERE place_id IS NULL OR place_id NOT IN (SELECT place_id FROM answers WHERE n = 1 AND status = 'NOT_FOUND')

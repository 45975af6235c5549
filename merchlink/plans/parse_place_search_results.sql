-- One row per candidate of every stored place-search answer that parses.
WITH p AS (
  SELECT search_key, fetched_at,
         from_json(response_json, '{"results":[{"id":"VARCHAR","place_id":"VARCHAR","name":"VARCHAR","formatted_address":"VARCHAR","types":["VARCHAR"]}],"status":"VARCHAR"}') AS j
  FROM place_search_results WHERE json_valid(response_json)
), e AS (
  SELECT search_key, fetched_at, j.status AS status, unnest(generate_series(1, len(j.results))) AS i, j.results AS rs FROM p
)
SELECT search_key, fetched_at, status, CAST(i AS INTEGER) AS rank, TRY_CAST(rs[i].id AS BIGINT) AS entity_id,
       rs[i].place_id AS place_id, rs[i].name AS name, rs[i].formatted_address AS formatted_address,
       coalesce(rs[i].types, []::VARCHAR[]) AS types, coalesce(list_contains(rs[i].types, 'establishment'), false) AS is_establishment
FROM e

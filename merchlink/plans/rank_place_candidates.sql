-- Ranked candidates of each search key whose latest parseable answer starts with an establishment.
WITH p AS (
  SELECT search_key,
         from_json(response_json, '{"results":[{"id":"VARCHAR","place_id":"VARCHAR","name":"VARCHAR","types":["VARCHAR"]}]}').results AS rs
  FROM place_search_results WHERE json_valid(response_json)
  QUALIFY row_number() OVER (PARTITION BY search_key ORDER BY fetched_at DESC, response_json DESC) = 1
), ok AS (SELECT * FROM p WHERE coalesce(list_contains(rs[1].types, 'establishment'), false)),
e AS (SELECT search_key, rs, unnest(generate_series(1, len(rs))) AS i FROM ok)
SELECT search_key, CAST(i AS INTEGER) AS rank, TRY_CAST(rs[i].id AS BIGINT) AS entity_id, rs[i].place_id AS place_id, rs[i].name AS name FROM e

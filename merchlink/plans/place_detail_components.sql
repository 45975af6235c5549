-- Address components of each place's latest parseable detail answer with status OK.
WITH p AS (
  SELECT place_id,
         from_json(details_json, '{"result":{"address_components":[{"long_name":"VARCHAR","short_name":"VARCHAR","types":["VARCHAR"]}]},"status":"VARCHAR"}') AS j,
         fetched_at, details_json
  FROM place_details WHERE json_valid(details_json)
), ok AS (
  SELECT place_id, j.result.address_components AS cs FROM p WHERE j.status = 'OK'
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, details_json DESC) = 1
), e AS (SELECT place_id, cs, unnest(generate_series(1, len(cs))) AS i FROM ok)
SELECT place_id, CAST(i AS INTEGER) AS pos, cs[i].long_name AS long_name, cs[i].short_name AS short_name, cs[i].types AS types FROM e

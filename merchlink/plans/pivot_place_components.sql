-- Golden rows with six address columns from their place's current detail components.
WITH p AS (
  SELECT place_id,
         from_json(details_json, '{"result":{"address_components":[{"long_name":"VARCHAR","types":["VARCHAR"]}]},"status":"VARCHAR"}') AS j,
         fetched_at, details_json
  FROM place_details WHERE json_valid(details_json)
), cur AS (
  SELECT place_id, j.result.address_components AS cs FROM p WHERE j.status = 'OK'
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, details_json DESC) = 1
), tagged AS (
  SELECT place_id, list_transform(cs, lambda c: struct_pack(
      slot := CASE
        WHEN len(list_filter(coalesce(c.types, []), lambda t: contains(t, 'locality'))) > 0 THEN 'city'
        WHEN len(list_filter(coalesce(c.types, []), lambda t: contains(t, 'administrative_area_level_1'))) > 0 THEN 'state'
        WHEN len(list_filter(coalesce(c.types, []), lambda t: contains(t, 'country'))) > 0 THEN 'country'
        WHEN len(list_filter(coalesce(c.types, []), lambda t: contains(t, 'postal_code'))) > 0 THEN 'zip'
        WHEN len(list_filter(coalesce(c.types, []), lambda t: contains(t, 'neighborhood'))) > 0 THEN 'addr2'
        WHEN len(list_filter(coalesce(c.types, []), lambda t: contains(t, 'administrative_area_level_2'))) > 0 THEN 'drop'
        ELSE 'addr1' END,
      v := coalesce(c.long_name, ''))) AS t
  FROM cur
), six AS (
  SELECT place_id,
    array_to_string(list_transform(list_filter(t, lambda x: x.slot = 'addr1'), lambda x: x.v), ' ') AS san_addr1,
    coalesce(list_transform(list_filter(t, lambda x: x.slot = 'addr2'), lambda x: x.v)[-1], '') AS san_addr2,
    coalesce(list_transform(list_filter(t, lambda x: x.slot = 'city'), lambda x: x.v)[-1], '') AS san_city,
    coalesce(list_transform(list_filter(t, lambda x: x.slot = 'state'), lambda x: x.v)[-1], '') AS san_state,
    coalesce(list_transform(list_filter(t, lambda x: x.slot = 'country'), lambda x: x.v)[-1], '') AS san_country,
    substr(array_to_string(list_transform(list_filter(t, lambda x: x.slot = 'zip'), lambda x: x.v), ''), 1, 5) AS san_zip
  FROM tagged
)
SELECT coalesce(san_addr1, '') AS san_addr1, coalesce(san_addr2, '') AS san_addr2, coalesce(san_city, '') AS san_city,
       coalesce(san_state, '') AS san_state, coalesce(san_country, '') AS san_country, coalesce(san_zip, '') AS san_zip,
       g.rank, g.entity_id, g.place_name, g.surr_key, g.id, g.bus_name, g.addr_line1, g.city, g.state, g.zip5, g.zip4,
       g.country, g.comments, g.confidence
FROM golden_copy g LEFT JOIN six USING (place_id)

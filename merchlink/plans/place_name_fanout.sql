-- Directory places per normalized name: counts, establishments, states and the top place.
SELECT upper(trim(place_name, ' ')) AS name, count(*)::BIGINT AS n_places,
       count(*) FILTER (WHERE list_contains(types, 'establishment'))::BIGINT AS n_establishments,
       count(DISTINCT upper(trim(coalesce(state, ''), ' ')))::BIGINT AS n_states,
       arg_min(place_id, (prominence IS NULL, -prominence, place_id)) AS top_place_id
FROM place_directory GROUP BY 1

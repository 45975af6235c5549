-- Every golden row flagged resolved when it carries an entity id.
SELECT entity_id IS NOT NULL AS resolved, rank, entity_id, place_id, surr_key, bus_name, comments, confidence FROM golden_copy

-- One golden row per entity id plus every unresolved row.
SELECT * FROM golden_copy WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY rank ASC NULLS LAST,
  TRY_CAST(regexp_extract(confidence, '^\s*([0-9]+)', 1) AS INTEGER) DESC NULLS LAST, surr_key ASC NULLS LAST, place_id ASC NULLS LAST,
  place_name ASC NULLS LAST, place_address ASC NULLS LAST, id ASC NULLS LAST, bus_name ASC NULLS LAST, addr_line1 ASC NULLS LAST,
  city ASC NULLS LAST, state ASC NULLS LAST, zip5 ASC NULLS LAST, zip4 ASC NULLS LAST, country ASC NULLS LAST, comments ASC NULLS LAST) = 1
UNION ALL
SELECT * FROM golden_copy WHERE entity_id IS NULL

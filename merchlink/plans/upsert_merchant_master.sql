-- The current version of each rec_id: latest updated_at (NULL oldest), then loaded_at, file, line.
SELECT * FROM merchant_records
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, source_file DESC, line_no DESC) = 1

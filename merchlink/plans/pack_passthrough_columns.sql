-- Payload columns joined with ';', NULL as ''.
SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key,
       CAST(rec_id AS VARCHAR) || ';' || coalesce(phone, '') || ';' || coalesce(category, '') || ';'
         || coalesce(full_address, '') || ';' || coalesce(notes, '') AS packed
FROM merchant_records

-- Surrogate key and the mandatory fields first, the other columns after in table order.
SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, name, addr1, addr2, city, state, zip, country,
       rec_id, source_file, line_no, phone, category, full_address, notes, updated_at, loaded_at
FROM merchant_records

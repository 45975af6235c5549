-- Name and address fields with characters outside printable ASCII removed, then trimmed.
SELECT source_file, line_no, rec_id,
       trim(regexp_replace(name, '[^ -~]', '', 'g'), ' ') AS name,
       trim(regexp_replace(addr1, '[^ -~]', '', 'g'), ' ') AS addr1,
       trim(regexp_replace(addr2, '[^ -~]', '', 'g'), ' ') AS addr2,
       trim(regexp_replace(city, '[^ -~]', '', 'g'), ' ') AS city,
       trim(regexp_replace(state, '[^ -~]', '', 'g'), ' ') AS state,
       trim(regexp_replace(zip, '[^ -~]', '', 'g'), ' ') AS zip,
       trim(regexp_replace(country, '[^ -~]', '', 'g'), ' ') AS country
FROM merchant_records

-- Every merchant row with cleaned role fields and the first validation rule it breaks.
WITH c AS (
  SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, rec_id,
         trim(regexp_replace(coalesce(name, ''), '[^ -~]', '', 'g'), ' ') AS name,
         trim(regexp_replace(coalesce(addr1, ''), '[^ -~]', '', 'g'), ' ') AS addr1,
         trim(regexp_replace(coalesce(addr2, ''), '[^ -~]', '', 'g'), ' ') AS addr2,
         trim(regexp_replace(coalesce(city, ''), '[^ -~]', '', 'g'), ' ') AS city,
         trim(regexp_replace(coalesce(state, ''), '[^ -~]', '', 'g'), ' ') AS state,
         trim(regexp_replace(coalesce(zip, ''), '[^ -~]', '', 'g'), ' ') AS zip,
         trim(regexp_replace(coalesce(country, ''), '[^ -~]', '', 'g'), ' ') AS country
  FROM merchant_records
)
SELECT surr_key, rec_id, name, addr1, addr2, city, state, zip, country, CASE
    WHEN addr1 = addr2 THEN 'address line1 and address line 2 are same'
    WHEN name = '' THEN 'Business name should be present'
    WHEN regexp_full_match(zip, '0*') THEN 'zip cannot be defaulted to 0'
    WHEN length(city) = 1 AND NOT regexp_full_match(city, '[A-Za-z+]') THEN 'city name should be populated with albhabets'
    WHEN regexp_full_match(name, '[0-9]+') THEN 'Numbers found in Business Name'
    WHEN lower(city) = 'usa' THEN 'city name cannot have country populated'
    WHEN regexp_full_match(city, '[0-9]*') THEN 'city name cannot contain numbers and zip codes'
    WHEN contains(name, 'www.') OR contains(name, 'WWW.') OR contains(name, '.com') OR contains(name, '.COM')
      THEN 'business name cannot contain urls'
    ELSE 'No Missing Fields' END AS comments
FROM c

-- Distinct postal request payloads of the merchant table, with how many rows give each.
WITH k AS (
  SELECT upper(trim(coalesce(name, ''), ' ')) AS name, upper(trim(coalesce(addr1, ''), ' ')) AS addr1,
         upper(trim(coalesce(addr2, ''), ' ')) AS addr2, upper(trim(coalesce(city, ''), ' ')) AS city,
         upper(trim(coalesce(state, ''), ' ')) AS state, substr(upper(trim(coalesce(zip, ''), ' ')), 1, 5) AS zip5
  FROM merchant_records
), g AS (SELECT name, addr1, addr2, city, state, zip5, count(*)::BIGINT AS n_records FROM k GROUP BY ALL)
SELECT name, addr1, addr2, city, state, zip5,
  '<Address ID="0"><FirmName>' || replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</FirmName>'
  || '<Address1>' || replace(replace(replace(addr1, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</Address1>'
  || '<Address2>' || replace(replace(replace(addr2, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</Address2>'
  || '<City>' || replace(replace(replace(city, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</City>'
  || '<State>' || replace(replace(replace(state, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</State>'
  || '<Zip5>' || replace(replace(replace(zip5, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</Zip5><Zip4></Zip4></Address>' AS request_xml,
  n_records
FROM g

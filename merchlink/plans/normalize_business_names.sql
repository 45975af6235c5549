-- Upper-cased names without ASCII '!'..'@', ~ ^ { } and the word CE, trimmed.
SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, name,
       trim(regexp_replace(regexp_replace(upper(coalesce(name, '')), '[!-@~^{}]', '', 'g'), '\bCE\b', '', 'g'), ' ') AS std_name
FROM merchant_records

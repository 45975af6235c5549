-- Every feed line split on '|', each field stripped of non-printable ASCII and * - [ ], rejoined.
SELECT source_file, line_no,
       array_to_string(list_transform(string_split(line, '|'), lambda f: trim(regexp_replace(f, '[^ -~]|[*\[\]-]', '', 'g'), ' ')), '|') AS clean_line,
       CAST(len(string_split(line, '|')) AS INTEGER) AS n_fields
FROM feed_lines

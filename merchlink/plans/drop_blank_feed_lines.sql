-- Feed lines of length greater than zero.
SELECT source_file, line_no, line FROM feed_lines WHERE length(line) > 0

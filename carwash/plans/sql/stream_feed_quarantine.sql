-- @feed_parsed
SELECT feed_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL

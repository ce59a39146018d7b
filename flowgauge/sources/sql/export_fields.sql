-- Each line below a header, with its unquoted fields as f; f is null if the line is malformed.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           if(starts_with(cell, '"'), replace(cell[2:-3], '""', '"'), left(cell, -1))
           FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS f
FROM export_lines
WHERE line_no <> 1

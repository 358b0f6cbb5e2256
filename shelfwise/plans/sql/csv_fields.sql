SELECT line_id, dataset,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
            THEN [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                  FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            ELSE [] END AS fields
FROM (SELECT DISTINCT * FROM export_lines)
WHERE line_no <> 1 AND line_text <> ''

WITH split AS (
    SELECT file_name, line_no,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS parts
    FROM export_lines
    WHERE line_no <> 1 AND line_text <> ''
      AND regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),){1,14}')
), unquoted AS (
    SELECT *, list_transform(parts, lambda p: if(p[1] = '"', replace(p[2:-2], '""', '"'), p)) AS texts
    FROM split
)
SELECT file_name, line_no,
       list_resize(list_transform(texts, lambda t:
           if(t IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, t)), 14) AS f
FROM unquoted

"""Reference DuckDB queries that the tests compare raw line validation against."""

JUDGED_LINES = """
trimmed AS (
    SELECT *, trim(line_text, ' ' || chr(9) || chr(13)) AS line, ends_with(line, ':') AS is_header,
           string_split(line, ',') AS fields
    FROM rating_lines),
sectioned AS (
    SELECT *,
           last_value(CASE WHEN is_header THEN replace(line, ':', '') END IGNORE NULLS)
               OVER so_far AS section,
           max(line_no) FILTER (is_header) OVER so_far AS header_line
    FROM trimmed WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)),
judged AS (
    SELECT *,
           CASE WHEN line = '' THEN 'blank'
                WHEN section IS NULL THEN 'no_header'
                WHEN NOT regexp_full_match(section, '-?[0-9]{1,18}') THEN 'bad_header'
                WHEN len(fields) <> 3 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '-?[0-9]{1,18}') THEN 'bad_user'
                WHEN NOT regexp_full_match(fields[2], '-?[0-9]{1,18}') THEN 'bad_rating'
                WHEN fields[3] <> '' AND NOT (
                    regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND fields[3] >= '0001' AND TRY_CAST(fields[3] AS DATE) IS NOT NULL)
                THEN 'bad_date' END AS reason
    FROM sectioned WHERE NOT is_header)"""

RATING_LINE_REJECTS = f"""
WITH {JUDGED_LINES}
SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""

SECTION_INDEX = f"""
WITH {JUDGED_LINES},
headers AS (
    SELECT file_name, header_line AS line_no,
           TRY_CAST(regexp_extract(section, '^-?[0-9]{{1,18}}$') AS BIGINT) AS movie_id,
           count(*) - 1 AS body_lines
    FROM sectioned WHERE header_line IS NOT NULL GROUP BY file_name, header_line, section)
SELECT *, CASE WHEN movie_id IS NOT NULL THEN CAST(row_number() OVER (
              PARTITION BY movie_id ORDER BY file_name, line_no) AS INTEGER) END AS occurrence
FROM headers"""

DELIVERY_LINE_ACCOUNTS = f"""
WITH {JUDGED_LINES},
kinds AS (
    SELECT file_name, coalesce(reason, 'loadable') AS kind FROM judged
    UNION ALL SELECT file_name, 'header' FROM trimmed WHERE is_header)
SELECT file_name, count(*) AS lines, count(*) FILTER (kind = 'header') AS headers,
       count(*) FILTER (kind = 'loadable') AS loadable, count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'no_header') AS no_header,
       count(*) FILTER (kind = 'bad_header') AS bad_header,
       count(*) FILTER (kind = 'field_count') AS field_count,
       count(*) FILTER (kind = 'bad_user') AS bad_user,
       count(*) FILTER (kind = 'bad_rating') AS bad_rating,
       count(*) FILTER (kind = 'bad_date') AS bad_date
FROM kinds GROUP BY file_name"""

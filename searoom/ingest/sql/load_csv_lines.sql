WITH split AS (
    SELECT DISTINCT source_file, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM ais_csv_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, '# Timestamp,')
), numbered AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN [fields[4], fields[5], fields[7]]
    ] AS numbers
    FROM split
)
SELECT source_file, line_no,
    CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) < 12 THEN 'short'
        WHEN len(fields) > 12 THEN 'long' ELSE 'ok' END AS line_status,
    fields[3] AS mmsi,
    CASE WHEN regexp_full_match(fields[1], '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND fields[1][7:10] <> '0000' THEN try_strptime(fields[1], '%d/%m/%Y %H:%M:%S') END AS ts,
    fields[10] AS vessel_name, numbers[1] AS latitude, numbers[2] AS longitude, numbers[3] AS sog
FROM numbered

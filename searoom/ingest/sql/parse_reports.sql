SELECT source_file, nullif(mmsi, '') AS mmsi,
    CASE WHEN regexp_full_match(timestamp_raw, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND timestamp_raw[7:10] <> '0000' THEN try_strptime(timestamp_raw, '%d/%m/%Y %H:%M:%S') END AS ts,
    nullif(vessel_name, '') AS vessel_name,
    numbers[1] AS latitude, numbers[2] AS longitude, numbers[3] AS sog
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN [latitude, longitude, sog]
    ] AS numbers
    FROM ais_reports
)

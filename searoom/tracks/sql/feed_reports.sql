-- The feed with times as plain UTC values, and as epoch seconds in t.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at),
    epoch_us(ts) // 1000000 AS t
FROM ais_positions

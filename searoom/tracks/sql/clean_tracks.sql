-- The tracks with their times also as epoch seconds.
SELECT *, epoch(ts)::BIGINT AS t FROM remove_jumps

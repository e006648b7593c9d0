SELECT feed_date, max_delay_seconds, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay BETWEEN 0 AND max_delay_seconds) AS n_timely,
    count(*) FILTER (delay > max_delay_seconds) AS n_late, n_timely / count(*) AS timely_share
FROM (
    SELECT received_at::DATE AS feed_date, epoch(received_at) - t AS delay,
        unnest([10, 60, 300, 600, 3600, 86400, 172800]) AS max_delay_seconds
    FROM located_reports
)
GROUP BY feed_date, max_delay_seconds

WITH spaced AS (
    SELECT *, epoch(minute_start)
        - lag(epoch(minute_start)) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY minute_start) AS gap
    FROM converging_vessels
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY minute_start) AS spell FROM spaced
), openings AS (
    SELECT *, count(*) OVER (PARTITION BY mmsi_1, mmsi_2, spell) AS n_alerts,
        round(bearing - cog_1 - 360 * round_even((bearing - cog_1) / 360, 0), 3) AS view_1,
        round(bearing + 180 - cog_2 - 360 * round_even((bearing + 180 - cog_2) / 360, 0), 3) AS view_2
    FROM numbered
    QUALIFY row_number() OVER (PARTITION BY mmsi_1, mmsi_2, spell ORDER BY minute_start) = 1
), sides AS (
    SELECT unnest([mmsi_1, mmsi_2]) AS mmsi, unnest([mmsi_2, mmsi_1]) AS partner, later, n_alerts, tcpa_seconds, dcpa_m,
        unnest([sog_1, sog_2]) AS start_sog, unnest([cog_1, cog_2]) AS start_cog,
        unnest([view_1, view_2]) AS sees, unnest([view_2, view_1]) AS is_seen
    FROM openings
), steering AS (
    SELECT mmsi, t, if(cog >= 0 AND cog < 360, cog, NULL) AS cog, sog FROM located_reports WHERE sog BETWEEN 0 AND 60
), turns AS (
    SELECT mmsi, partner, later, sog, round(cog - start_cog - 360 * round_even((cog - start_cog) / 360, 0), 3) AS turn
    FROM sides JOIN steering USING (mmsi)
    WHERE t > later AND t - later <= tcpa_seconds
), responses AS (
    SELECT mmsi, partner, later, max(if(turn < 0, 0, turn)) AS starboard_turn,
        max(if(turn > 0, 0, -turn)) AS port_turn, min(sog) AS min_sog
    FROM turns GROUP BY ALL
)
SELECT mmsi, partner, make_timestamp(later * 1000000) AS start_ts, n_alerts, tcpa_seconds, dcpa_m, start_sog, start_cog,
    sees AS partner_bearing,
    CASE WHEN abs(sees) > 112.5 OR abs(is_seen) > 112.5 THEN 'overtaking'
        WHEN abs(sees) <= 6 AND abs(is_seen) <= 6 THEN 'head_on'
        WHEN (sees > 0) <> (is_seen > 0) THEN 'crossing' ELSE 'passing' END AS situation,
    CASE situation WHEN 'overtaking' THEN if(abs(is_seen) > 112.5, 'give_way', 'stand_on')
        WHEN 'head_on' THEN 'give_way' WHEN 'crossing' THEN if(sees > 0, 'give_way', 'stand_on')
        ELSE 'none' END AS duty,
    starboard_turn, port_turn, min_sog,
    CASE WHEN min_sog IS NULL THEN 'unheard'
        WHEN greatest(starboard_turn, port_turn) >= 20
            THEN if(starboard_turn >= port_turn, 'turned_starboard', 'turned_port')
        WHEN min_sog <= start_sog * 0.75 THEN 'slowed'
        WHEN starboard_turn IS NULL THEN 'kept_speed' ELSE 'held_on' END AS action
FROM sides LEFT JOIN responses USING (mmsi, partner, later)

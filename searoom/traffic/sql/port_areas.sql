SELECT * FROM watch_areas WHERE area_kind IN ('harbour', 'anchorage')

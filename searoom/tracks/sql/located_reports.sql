SELECT * FROM feed_reports
WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180

SELECT * FROM located_reports WHERE sog BETWEEN 0.5 AND 60 AND NOT isnan(sog)

SELECT * FROM located_reports WHERE sog >= 0 AND sog < 0.5 AND NOT isnan(sog)

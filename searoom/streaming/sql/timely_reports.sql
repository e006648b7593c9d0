SELECT * FROM located_reports WHERE epoch(received_at) - t BETWEEN 0 AND 600 AND NOT isnan(sog)

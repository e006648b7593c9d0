SELECT mmsi_1, mmsi_2, minute_start, tcpa_seconds, dcpa_m FROM converging_vessels

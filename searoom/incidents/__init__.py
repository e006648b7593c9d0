"""Analysis of filed incidents: surrounding tracks, nearby vessels and detection results."""

"""Vessel identity: names, static attributes, and MMSIs that do not map one-to-one to a vessel."""

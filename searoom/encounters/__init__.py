"""Detect and rank potential collisions from cleaned tracks.

A *pair* is two close reports from different vessels. A *candidate* is the closest pair for two vessels
in one minute. Candidates are enriched with features (*evidence*), validated, and assigned a *score*.
A lower score means a collision is more likely.
"""

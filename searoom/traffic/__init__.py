"""Traffic analytics: vessel movements, density, encounters, mooring zones and feed health."""

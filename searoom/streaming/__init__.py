"""Structured Streaming jobs for the live feed. Each can be safely stopped and restarted at any point."""

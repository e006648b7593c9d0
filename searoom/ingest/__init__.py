"""Parse raw text into typed position reports."""

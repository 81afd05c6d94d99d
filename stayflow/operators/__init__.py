"""Reusable DataFrame operators: ranking, rollups, sessions, sketches, sampling."""

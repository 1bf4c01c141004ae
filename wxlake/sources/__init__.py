"""Readers: stored tables, the raw city list and landed weather-service responses."""

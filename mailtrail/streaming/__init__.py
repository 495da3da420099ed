"""Structured Streaming variants: contacts from arriving page texts, first sightings, hourly fetch counts."""

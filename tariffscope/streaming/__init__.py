"""Structured Streaming jobs: ingestion, running usage, alerts, late arrivals."""

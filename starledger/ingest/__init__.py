"""Ingestion pipeline from search results to snapshot history: catalog, fetch, landing zone and load."""

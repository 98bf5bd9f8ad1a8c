"""Ingestion and storage: the landing area, feed file formats, the loader and warehouse tables."""

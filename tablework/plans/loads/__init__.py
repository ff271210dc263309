"""Ingestion jobs for files uploaded by suppliers and staff."""

"""Structured Streaming ingestion and live reports over landing exit log files."""

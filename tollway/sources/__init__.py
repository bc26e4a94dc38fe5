"""Readers for the exit logs, the station distance file and tariffs."""

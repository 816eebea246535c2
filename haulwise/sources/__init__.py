"""Readers for the source tables and the stores that hold the export's state."""

"""Readers and writers at the edges of the warehouse: raw sources, layer
tables, catalog entries and database exports."""

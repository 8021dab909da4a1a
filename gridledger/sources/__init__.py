"""Input tables, their declared schemas, and parsers for landed API responses."""

"""Column-to-column functions. None needs Python at run time, and none raises on bad data."""

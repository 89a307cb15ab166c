"""Table scans, writers and the shared output folder."""

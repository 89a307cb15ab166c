"""End-to-end jobs: each takes a session and a table folder and returns a DataFrame."""

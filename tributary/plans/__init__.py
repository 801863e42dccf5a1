"""Jobs over a folder of parquet tables: each takes a session and the folder and returns a DataFrame."""

"""Ready-made jobs: each takes a session and a data folder holding the stored tables
(``<name>.parquet``) and returns its result as a lazy DataFrame."""

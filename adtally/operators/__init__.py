"""DataFrame-to-DataFrame operators of the ingest, landing and maintenance jobs."""

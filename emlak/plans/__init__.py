"""End-to-end jobs and the catalog of queries over a folder of input tables."""

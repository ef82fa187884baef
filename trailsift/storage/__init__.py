"""Storage for job outputs, scratch tables and the persisted state of incremental jobs."""

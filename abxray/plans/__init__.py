"""End-to-end jobs: each reads the tables under a folder and returns the job's result."""

"""End-to-end batch jobs that read the logs and write tables, reports and submissions."""

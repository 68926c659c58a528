"""Multi-step batch jobs that write and publish tables."""

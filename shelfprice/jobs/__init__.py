"""End-to-end batch jobs that load feed deliveries into published tables."""

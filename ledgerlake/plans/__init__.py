"""End-to-end jobs: chains of operators from landed tables to published tables."""

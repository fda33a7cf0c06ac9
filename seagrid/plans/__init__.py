"""End-to-end jobs: dataset ingests, refreshes, publishing and merges."""

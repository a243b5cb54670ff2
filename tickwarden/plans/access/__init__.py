"""Jobs that serve data access requests and report their outcomes and latency."""

"""DataFrame operators: staging models, marts, reports, data tests and models."""

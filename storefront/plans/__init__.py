"""Ready-to-run queries, the report suites and the batch runner."""

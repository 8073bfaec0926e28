"""DataFrame operators: aggregates, leaderboards, histograms, follow-up analyses."""

"""DataFrame operators: cleaning, profiling, aggregates, queries, reports,
geography, saved filter sets and approximate summaries."""

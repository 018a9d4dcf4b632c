"""DataFrame-to-DataFrame operators: relational helpers and the learning and ranking jobs."""

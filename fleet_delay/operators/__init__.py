"""DataFrame operators: matching, delays, features, aggregates, rankings."""

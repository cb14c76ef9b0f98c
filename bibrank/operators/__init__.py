"""DataFrame operators: edges, the ranking rounds, ordering and graph algorithms."""

"""DataFrame operators: incremental loading, cleaning, ordered sequences and statistics."""

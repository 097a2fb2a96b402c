"""DataFrame operators: relational steps, statistics, reshaping, ordering, cleaning, features,
splits, metrics, basket mining and neighbour search."""

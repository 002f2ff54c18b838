"""DataFrame operators: examples, splits, scaling, models, neighbours and metrics."""

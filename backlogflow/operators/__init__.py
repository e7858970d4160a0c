"""DataFrame-in, DataFrame-out operators on snapshot rows."""

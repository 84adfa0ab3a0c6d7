"""DataFrame transformations, parameterised by keys and column names."""

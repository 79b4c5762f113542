"""DataFrame operators: each takes and returns DataFrames, parameterised by column names."""

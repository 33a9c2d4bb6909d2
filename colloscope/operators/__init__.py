"""Table-level operators of the collocation job, each DataFrame in, DataFrame out."""

"""Column expressions: tokens, decades, scores and score text."""

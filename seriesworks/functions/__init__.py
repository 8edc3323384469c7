"""Column helpers: text clean-up, vectors stored as arrays, scores and times."""

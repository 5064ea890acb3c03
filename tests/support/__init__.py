"""XML builders and row-by-row reference implementations that share no code with the library."""

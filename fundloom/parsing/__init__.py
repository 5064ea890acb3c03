"""Two event XML parsers that return the same values: a regex fast path and a general fallback."""

"""Column expressions for JSON, timestamps, rounding, text, photo hashes and scores."""

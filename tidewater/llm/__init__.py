"""Text-corpus operators: tokens, duplicates, languages, quality and extraction for training data."""

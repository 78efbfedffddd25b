"""Training-data operators for text corpora: duplicates, quality, toxicity, archives, tokens, licences, leaks, search."""

"""Operators for preparing language model training data. The rest of wordtide does not import this package."""

"""Text- and vector-corpus operators for preparing language-model training data."""

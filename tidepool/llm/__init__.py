"""Operators for preparing language-model training data: classify, de-duplicate, clean, score and tokenise text."""

"""Operators for preparing language-model training data: text, conversations, vectors and archives."""

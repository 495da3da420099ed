"""Operators for preparing language-model training data: de-duplication, search, mixing,
filtering, tokenizing and formatting. ``queries`` applies each one to a folder of tables."""

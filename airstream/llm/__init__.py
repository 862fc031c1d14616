"""Preparation of language-model training data: filters, near-duplicate joins,
decontamination, vector search, personal data, tokenisation and page text.

Nothing else in the library imports this subpackage.
"""

"""Preparation of language-model training data: filtering, de-duplication, extraction, encoding."""

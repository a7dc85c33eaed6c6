"""Preparation of text corpora for training language models: scoring,
deduplication, personal data, quality, secrets, tokenizing, search, licences,
toxicity and source mixing."""

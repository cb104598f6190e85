"""Operators for preparing text corpora: fingerprints, near-duplicates, mixing, tokens, language, licences, toxicity."""

"""Reusable operators: dictionary lookups and lexicon sentiment."""

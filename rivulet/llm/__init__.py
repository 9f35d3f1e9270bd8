"""Operators for preparing training data: sharding, filtering, de-duplication, tokenising, scoring."""

"""Preparing text collections for language-model training: quality rules,
near copies, repeated passages, mixing, sharding, packing, scoring,
fingerprints and page extraction.  Nothing else in the package imports it."""

"""Preparing text corpora for language-model training.

Archives, sharding, near-duplicate removal, source mixing, quality scoring,
chat rendering, token counting, vector search and sequence packing, each as an
operator over DataFrames; ``jobs`` applies them to the stored tables.
"""

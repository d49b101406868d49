"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Each module implements one DataFrame operator; ``queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this subpackage.
"""

"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Each operator is a DataFrame transformation in its own module, and `queries` applies them to a directory
of tables. Nothing else in the library depends on this package.
"""

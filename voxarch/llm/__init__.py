"""Text preprocessing for language-model training: filtering, deduplication, mixing, formats and search.

Nothing else in the library imports this subpackage. It additionally requires ``xxhash``, ``zstandard`` and
``tokenizers`` on both the driver and executors. Operators read only the columns they specify and ignore the rest.
"""

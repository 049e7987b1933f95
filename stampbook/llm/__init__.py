"""Text corpus preparation for language-model training: archiving, filtering, deduplication and tokenisation.

See ``README.md`` in this folder. Nothing else in the library depends on this package.
"""

"""Text preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

The operators take a table of documents with the columns ``doc_id`` and ``text``. Nothing else in the library depends
on this package.
"""

"""Text preprocessing for language models: filtering, deduplication, search, tokenisation and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. The two columns form a composite key, so rows
with duplicate or null ids still get their own results. ``queries`` applies each operator to a
directory of tables.
"""

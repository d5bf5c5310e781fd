"""Text corpus preparation for language model training: deduplication, scanning, filtering, mixing and sharding.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Operators that return
input rows preserve all other columns, and an output column overwrites any input column with the same name.
Nothing else in the library depends on this subpackage.
"""

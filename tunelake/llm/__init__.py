"""Operators that turn a raw text corpus into training data for language models.

Cleaning:       `html_text`, `language_id`, `quality_rules`
Deduplication:  `line_dedup`, `simhash`, `embedding_dedup`
Tokenization:   `byte_bpe`, `token_counts`, `token_shards`, `packing`

Operators take their input column names as arguments, and ids are integers. Operators that add columns overwrite
existing columns of the same name; the others ignore extra columns. Empty input produces an empty result with the same
output schema. Nothing else in the library depends on this package.
"""

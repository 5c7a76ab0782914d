"""Text preprocessing for language model training: extract, score, filter, deduplicate, scan, mix, pack and search.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows are separate documents with identical results, and a null ``doc_id`` is treated as a regular ID;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces empty output.

Nothing else in the library depends on this package.
"""

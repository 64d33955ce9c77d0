"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Every operator processes the full text, treats
null text as empty, ignores unrelated columns, and returns an empty result for empty input.
Cross-document operators first apply :func:`tripfold.llm.corpus.deduplicate_by_doc_id`; the others
process each row independently, regardless of its id. Most scan their input more than once, and a
retried task must see the same rows in the same order, so pass them materialised tables.

Nothing else in the library imports this package.
"""

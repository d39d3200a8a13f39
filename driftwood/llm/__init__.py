"""Operators that prepare text corpora for language-model training.

They clean, deduplicate, mix, tokenise and pack a ``documents`` table
(doc_id, text, lang, source, ...) and search an ``embeddings`` table. Nothing
else in the library depends on this package.

Conventions shared by all operators:

* A null text counts as an empty text, a null ``doc_id`` as the largest id.
* Rows that share a ``doc_id`` are one document to every decision.
* Work tables go to the session's shared checkpoint folder as Parquet, so a
  lost executor costs a retry of its tasks and nothing else.
"""

"""Operators that turn a raw text collection into training data for language models.

Every operator takes a DataFrame of documents with the columns `doc_id` and `text`. Edge cases are
handled consistently:

* Null text is treated as an empty string, and each text is always processed in full.
* A null `doc_id` is treated as a regular ID.
* Rows with the same `doc_id` and `text` produce the same results.
* Other columns are never read, regardless of name. Operators that filter or transform documents
  pass them through unchanged, and operators that report on documents drop them.
* Empty input produces an empty result with the usual schema.
"""

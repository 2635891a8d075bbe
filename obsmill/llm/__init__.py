"""Operators that prepare a text corpus for training language models.

Inputs are documents with `doc_id` and `text` columns. The rest of the library does not depend on
this package.
"""

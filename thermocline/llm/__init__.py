"""Operators that turn raw text into training data for language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``. The rest of the library
does not depend on this package.
"""

"""Operators that turn raw pages and documents into training data for language models.

Documents are tables with a long ``doc_id`` and a string ``text``. Operators read only the columns they name,
so extra columns can have any names. ``queries`` applies each operator to a folder of tables.
Nothing else in the library depends on this package.
"""

"""Operators for preparing language-model training text.

Every operator takes and returns DataFrames; ``queries`` applies each of them
to the tables of a folder.  ``documents`` tables have the columns ``doc_id,
text, lang, source, n_chars``; operators read only the columns they name.
"""

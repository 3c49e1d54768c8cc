"""Operators for preparing language-model training text.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns
are ignored or passed through) and returns a DataFrame.  ``queries`` applies
each operator to the stored tables of a folder.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes a table of documents (``doc_id``, ``text`` and any further columns) and
returns a DataFrame. Input columns travel through an operator in one struct, so a column of the
input may have any name; where it has the name of a result column, the result replaces it.
"""

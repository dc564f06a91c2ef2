"""Preparing text corpora for language-model training: one module per operator.

Operators take a DataFrame with a ``doc_id`` and a ``text`` column and ignore every other
column, so extra columns may have any name.  :mod:`quarry.llm.queries` applies each operator
to the ``documents`` table of a folder.
"""

"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any other columns) and the job that applies it to a folder of tables.
Nothing outside this subpackage imports it.
"""

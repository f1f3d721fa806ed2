"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``, ``source``, ...)
or a ``pages`` table (``page_id``, ``url``, ``html``). ``jobs`` applies them to tables in a folder.
"""

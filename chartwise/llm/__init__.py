"""Operators that prepare text for training language models.

Each module holds one operator over a documents table (``doc_id``, ``text``,
``lang``, ``source``); :mod:`chartwise.llm.queries` applies them to the tables
of a data folder.
"""

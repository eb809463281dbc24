"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over a table of
documents (``doc_id``, ``text`` and any further columns).  ``jobs`` applies the
operators to the tables of a data folder with production settings, and
``corpus_pipeline`` at the top of the repository chains five of them.
"""

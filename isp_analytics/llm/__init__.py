"""Preparation of text, page and vector corpora for language-model training.

Each module holds one operator with its own general interface.  ``jobs`` applies
the operators to a folder of tables, and ``corpus_pipeline`` at the top of the
repository chains five of them into one clean-up of a document table.
"""

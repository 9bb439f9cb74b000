"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Those that transform or
score rows return the input columns plus their own, replacing any with the same name. Corpus-level
operators return a narrow table keyed by ``doc_id`` to avoid shuffling the text.
"""

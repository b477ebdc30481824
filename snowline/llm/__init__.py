"""Operators for preparing text corpora that train language models.

Each module holds one operator over a DataFrame (tokenizing, search, packing, language
identification, de-duplication, sanitising, archives, toxicity); ``queries`` applies them
to whole tables of a folder. Nothing outside this package imports it.
"""

"""Preparing text corpora for language-model training.

One module per operator: quality scoring, near-duplicate and repeated-passage removal, chat formatting, token
counting, encoding and alignment, sequence packing, web archives, vector search, shared beginnings of conversations and
credentials in texts. ``queries`` applies each of them to the tables of a corpus folder. Nothing outside this package
imports it.
"""

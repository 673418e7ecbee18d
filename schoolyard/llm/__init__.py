"""Preparing text corpora for language-model training: cleaning, language
identification, deduplication, source mixing and tokenisation.

Every operator takes a DataFrame of documents with a ``doc_id`` and a ``text``
column; further columns are allowed and ignored unless named.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames: quality scoring, near-duplicate
removal, decontamination, personal-data redaction, packing, token files, URL
rules, language identification, vector search and chat formatting.  ``queries``
applies them to the tables of a source folder.
"""

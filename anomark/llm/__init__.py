"""Preparation of text corpora for training language models.

Column functions and DataFrame functions over a documents table: language
identification, exact and near duplicates, source mixing, tokenisation,
quality, toxicity, personal data, licence notices and language-model scores.
``queries`` applies each of them to the ``documents`` table of a folder.
"""

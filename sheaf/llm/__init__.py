"""Operators that prepare text for language-model training.

Each module holds one operator over a DataFrame of documents (or web pages);
``queries`` applies them to the tables of a folder.
"""

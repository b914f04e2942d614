"""Preparing a text corpus for language-model training.

Each module is one Spark job on documents, pages, vectors or conversations; see
its docstring for what it does with empty, missing and repeated rows.  Nothing
outside this subpackage depends on it.
"""

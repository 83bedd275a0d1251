"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface; :mod:`pricelens.llm.jobs`
applies them to the ``documents`` table of a folder.
"""

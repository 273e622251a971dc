"""Operators that prepare document tables for language-model training.

Each module holds one operator with a general interface; ``queries`` applies them to the tables of a folder.
Nothing outside this subpackage imports it.
"""

"""Operators for preparing language-model training text, and their queries.

Each operator module works on any DataFrame with an identifier and a text
column; ``queries`` applies them to a folder of tables.
"""

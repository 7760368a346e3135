"""Operators for preparing training text for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to whole tables of
documents, benchmark items and web pages.
"""

"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; :mod:`lakeshore.llm.queries` applies
them to whole tables. Nothing outside this package imports it.
"""

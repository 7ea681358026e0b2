"""Preparation of language-model training data: formatting, cleaning, de-duplication, packing.

Each module holds one operator on DataFrames; :mod:`wordtally.llm.queries`
applies them to a folder of input tables.
"""

"""Preparation of language-model training data: filtering, de-duplication, extraction, formatting and encoding.

Functions that run in Python workers travel with the job, so workers need no
installed copy of this package.
"""

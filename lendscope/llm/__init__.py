"""Preparing text corpora for language-model training: quality rules, language
identification, scoring, near-duplicate removal, mixing, packing and chat
formatting, each a function from DataFrames to a DataFrame.
"""

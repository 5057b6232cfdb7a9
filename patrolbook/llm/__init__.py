"""Operators that prepare large text collections for training language
models: quality filtering, deduplication, personal-data redaction, URL and
toxicity judgements, packing and byte-level tokenization.

Every operator takes a DataFrame with the columns it names, whatever else
the table holds, and works on whole tables and whole texts.
"""

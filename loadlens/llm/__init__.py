"""Operators for preparing language-model training text with Spark.

Each module holds one operator: language identification, line, passage and
document deduplication, benchmark decontamination, URL filtering, source mixing
and language-model scoring.  ``queries`` applies each to the tables of a folder.

Rules shared by all operators: input columns other than the named ones are
ignored or passed on untouched; a result column replaces an input column of the
same name; empty tables give empty results.
"""

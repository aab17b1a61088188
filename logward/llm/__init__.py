"""Corpus preparation for language-model training, on top of Spark.

Each module holds one operator over a table of documents: token files,
packing, length statistics, language identification, toxicity scoring,
URL rules, search, near-duplicate joins, line de-duplication and benchmark
decontamination.  ``queries`` applies them to a folder of tables.
"""

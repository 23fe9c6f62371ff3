"""Preparing text corpora for training language models: filtering, duplicate
removal, decontamination, mixing and sharding of documents, language and
toxicity models, language-model scores and tool-call formatting.

Each module holds one operator that works on a DataFrame with any columns, and
a job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""

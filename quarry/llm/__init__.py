"""Preparation of text corpora for language-model training: each module holds one
operator (``DataFrame -> DataFrame``) and the query ``(spark, root) -> DataFrame``
that applies it to a whole table."""

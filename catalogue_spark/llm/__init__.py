"""Preparation of text corpora for training language models.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others are allowed
and ignored unless named) and treats a null text as an empty one. Each module also has one
function of ``(spark, data_dir)`` that runs its operator over the table ``documents``.
"""

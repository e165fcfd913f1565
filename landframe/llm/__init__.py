"""Preparing web documents as training text for language models.

Every module holds one operation over a table of documents (``doc_id``, ``text``) or web
pages: sharding, quality rules, archive derivatives, main-text extraction, byte-pair
encoding, personal data, near duplicates, benchmark leaks, secrets and license notices.
``jobs`` has a ready-made job for each, a function of ``(spark, root)``.
"""

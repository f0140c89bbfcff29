"""Spark-native analytics for wide multi-label assay tables.

Subpackages:

* ``sources``: table readers, delimited-text reader, ingestion, stores.
* ``functions``: Column expressions (block columns, statistics, hashing).
* ``operators``: DataFrame operators and fitted feature stages.
* ``plans``: end-to-end jobs over a folder of tables.
* ``llm``: data for language models; optional, nothing else imports it.
"""

"""Operators for preparing text corpora at scale: filtering, deduplication, decontamination,
personal-data detection, tokenization, packing, sharding and archiving.

Each module holds one operator with its own general interface, and a function of
``(spark, sf_dir)`` that applies it to the whole table it is meant for. Nothing else in the
library depends on this subpackage.
"""

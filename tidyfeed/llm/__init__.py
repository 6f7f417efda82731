"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own interface: quality rules, near-duplicate grouping,
source mixing, sharding, packing, token counts, licence scans, chat formatting, URL filtering,
nearest-neighbour search, periodic runs, exact copies and fill-in-the-middle texts. ``queries``
applies them to stored tables and returns compact digests.
"""

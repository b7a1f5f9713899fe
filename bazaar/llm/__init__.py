"""Training-data operators: tokenising, scoring, de-duplicating, filtering,
sharding, packing and archiving text corpora.

Nothing else in the package imports this one. `jobs.py` applies each operator to
the tables of a corpus folder (`documents`, `labels`, `pages`, `benchmark`).
"""

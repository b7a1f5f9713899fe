"""bazaar: a retail order lakehouse on PySpark.

Raw order exports, order lines, daily customer and product extracts and
exchange-rate responses are landed with lineage, cleaned and de-duplicated,
tracked as type-2 histories, published as a currency-normalised star schema
and reported on, all as DataFrame functions that Spark plans and distributes.

Layout:
    functions/  Column -> Column helpers (cleaning, keys, money)
    sources/    readers of the raw tables, paged exports and rate payloads
    operators/  reusable DataFrame operators (dedup, SCD2, joins, upserts, ranks)
    plans/      the table models, reports, profiles and checks
    sinks/      the lake: table paths and day-scoped writes
    streaming/  Structured Streaming variants of the order loads
    jobs/       one function per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"

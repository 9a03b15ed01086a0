"""martsmith: a governed sales data mart built from plain Spark DataFrame operations.

The library turns order, line-item, customer and geography tables into a customer
dimension, an order fact and a monthly sales summary by region; loads a typed CSV
seed; publishes documented tables and views; checks the models for missing values,
duplicate keys and broken references; and masks personal data on read according to
column tags and the reader's role.

Layout:
    sources/    reading source tables with declared types, CSV seeds, built relations
    functions/  scalar column expressions (dates, money, hashing, redaction)
    operators/  staging projections, joins, aggregates, checks, masking
    plans/      composed models and whole builds (refresh, incremental merge)
    sinks/      table and view writers that keep descriptions and tags
    streaming/  the regional sales mart maintained over arriving orders and lines
    jobs/       one entry point per published query, taking (spark, source_dir)
"""

__version__ = "0.1.0"

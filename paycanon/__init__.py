"""paycanon: payment-event canonicalisation and analytics on Spark.

Three product feeds with their own text schemas (cards, transfers, bill
payments) are mapped to one canonical event table with exact integer money,
UTC timestamps, deterministic keys and the original record preserved.  Rows
that cannot be mapped or that break the canonical contract are set aside in
a quarantine table with their reasons.  Business and data-quality questions
are answered from the canonical store with built-in DataFrame operations.

Layout:

* ``schemas``     struct types, vocabularies and constants.
* ``functions``   column expressions: amounts, timestamps, keys, JSON bags.
* ``operators``   DataFrame -> DataFrame steps: feed adapters, FX, contract
                  checks, legacy upgrade, analytics and monitoring views.
* ``sources``     readers and writers for feeds, the store and quarantine.
* ``plans``       whole jobs (ingest, migrate, revalidate) and ready-made
                  queries over a folder of input tables.
* ``streaming``   the ingest and two views as Structured Streaming queries.
"""

__version__ = "0.2.0"

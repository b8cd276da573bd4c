"""ledgerline: a delivery-settlement warehouse on Spark.

Raw courier and delivery payloads land from a paginated REST API into append-only
logs.  Incremental loads turn them into a courier dimension and a delivery fact
table, and two marts are computed from the warehouse in exact decimal arithmetic:
a monthly courier payout ledger and a daily restaurant settlement report.

Subpackages:

* ``sources``   -- table reads, API page landing, the REST data source, the
                   warehouse table store with atomic multi-table commits, JDBC export.
* ``functions`` -- column functions: payload parsing, payout tiers, canonical JSON.
* ``operators`` -- DataFrame operators: keyed merges, the referential gate,
                   constraint checks, lookups, sorted pages, statistics.
* ``plans``     -- the jobs: loads, marts, reports and audits.
* ``streaming`` -- Structured Streaming refresh of dimension, facts and ledgers.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

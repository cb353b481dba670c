"""eventfold: replay and follow an ordered log of post events into current-state tables.

The library turns landed event envelopes (position, event_id, type, payload bytes,
landed_at) into the ``post`` and ``post_tag`` tables with Spark DataFrame jobs:
parse payloads by event type, set aside invalid events, append inserts, and fold
updates as "latest write per key and column wins".  The same fold serves batch
replay, Structured Streaming micro-batches, time travel and change feeds.

Layout:

* ``eventfold.functions`` -- column expressions: payload decoding, JSON reading,
  strict time parsing, description sanitising; the event catalogue.
* ``eventfold.sources``   -- envelope and table schemas, readers, sinks, catalog.
* ``eventfold.operators`` -- log hygiene (dedup, gaps, routing), parsing,
  validation, the projection fold, share-chain resolution.
* ``eventfold.plans``     -- history (time travel, change feed), search documents,
  reports and approximate summaries built on the projection.
* ``eventfold.streaming`` -- micro-batch projection with table-backed state.
* ``eventfold.jobs``      -- ready-to-run jobs over a folder of tables.
"""

__version__ = "0.1.0"

"""strata: a PySpark sales warehouse.

Raw CRM and ERP extracts land in a bronze layer, are cleansed into silver and
published as a gold star schema (customer and product dimensions around a sales
fact). Every step is a DataFrame transformation, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.

Packages:

* ``strata.functions``  column expressions: code decoding, key conforming, date
  parsing, amount and price repair.
* ``strata.operators``  DataFrame operators: newest-record selection, gap-free
  surrogate keys, running totals, lookups, connected components.
* ``strata.sources``    source tables, the raw CSV delivery parser and the
  versioned table store with its audit log.
* ``strata.plans``      the bronze, silver and gold pipelines and the reports
  built on them.
* ``strata.streaming``  Structured Streaming versions of ingest and aggregates.
"""

from strata.config import DEFAULT_AS_OF, RunConfig

__all__ = ["DEFAULT_AS_OF", "RunConfig"]

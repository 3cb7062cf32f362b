"""skewkit: joins, aggregates, profiles and file layouts for large, skewed warehouse tables.

Plain functions that take and return Spark DataFrames; callers own the session.

* ``skewkit.functions``  -- column expressions: amounts, row hashes, salts.
* ``skewkit.sources``    -- declared schemas, readers, ingest, payment log parsing.
* ``skewkit.operators``  -- joins (broadcast, merge, salted), aggregates, profiles, layouts.
* ``skewkit.plans``      -- the shop's sale detail, revenue and data-quality reports, and
                            ready-made jobs over a source of shop tables.
* ``skewkit.streaming``  -- streaming ingest of the cart and payment logs.
"""

__version__ = "0.1.0"

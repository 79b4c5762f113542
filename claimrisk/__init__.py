"""claimrisk: claim-severity analytics on Apache Spark.

Turns a table of restaurant liability claims into features, fits competing
severity models (a Gamma GLM and gradient-boosted trees), picks a champion,
and reports how well it separates cheap claims from expensive ones.

Layout:

* ``sources``   - declared table schemas, checked reads, idempotent writes.
* ``functions`` - Column-level building blocks (seeded draws, calendar flags).
* ``operators`` - DataFrame-to-DataFrame operators (derivations, features,
  splits, equal-count buckets, metrics, segment reports).
* ``models``    - model fitting, scoring, run records and the model registry.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs over arriving claims and scores.
"""

__version__ = "0.1.0"

"""repopulse: software-development activity analytics on Spark.

The library turns commit, pull-request and issue JSON landed from a code
host's REST API into typed snapshot tables, staging views and two metric
marts (per developer and per repository), evaluates data-quality rules,
trains and scores a pull-request merge classifier with MLlib, and builds the
ranked report tables a dashboard shows.  Every step is a DataFrame-in,
DataFrame-out function, so callers compose them with ``DataFrame.transform``.

Layout:

* ``functions``  -- Column helpers: JSON key presence, exact rounding,
  Sunday-based weeks, text truncation.
* ``sources``    -- reading landed feeds and writing snapshot / mart tables.
* ``operators``  -- flattening, snapshots, staging, metrics, quality rules,
  reports and the model's feature, split, fit and evaluation steps.
* ``plans``      -- end-to-end jobs that read a landing folder and run the
  operators, one function per job.
* ``streaming``  -- Structured Streaming jobs that keep snapshots and marts
  current as landings arrive.
"""

__version__ = "0.1.0"

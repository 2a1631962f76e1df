"""revlens: pull-request and code-review analytics on Spark.

The library turns landed API records of a hosted git service (pull requests,
reviews, detail fetches, repository and account metadata, file listings) into
clean tables, a validated star schema and engineering KPIs such as cycle time,
merge volume, review responsiveness, review coverage and test-file trends.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans the whole job and the work scales with the
cluster.  Modules:

* ``revlens.functions``  column expressions (time parsing, keys, labels, globs)
* ``revlens.sources``    table readers, landed JSON pages, staging tables
* ``revlens.operators``  feeds, cleaning, dimensions, facts, KPIs, checks
* ``revlens.plans``      batch jobs over a landing folder and the warehouse
* ``revlens.streaming``  incremental and streaming loads
"""

__version__ = "0.1.0"

"""cohortis: install attribution, data-quality audits and retention on Spark.

The library reads the day-partitioned tracking log of a mobile-app attribution
service, resolves device identities, audits the attribution fields, computes
which devices come back one, two and three or more days after an install, and
publishes the results as tab-separated files and warehouse tables.  Every job
is a composition of DataFrame operations that Spark plans and distributes.
"""

__version__ = "0.1.0"

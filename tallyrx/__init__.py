"""tallyrx: pharmacy-claim billing and contract reconciliation on Spark.

Every job is a lazy ``DataFrame`` plan built from a :class:`~tallyrx.sources.tables.Catalog`
of typed tables: a signed claim ledger, point-in-time joins to effective-dated dimensions,
exact decimal pricing against a contract rate card, and the reports and checks built on them.
"""

__version__ = "0.1.0"

"""marketlens: PySpark jobs and operators for market, funding and product analytics.

Subpackages: ``sources`` (typed reads, JDBC, SQL, writers), ``functions``
(column expressions), ``operators`` (generic DataFrame operators),
``plans`` (the jobs of each domain) and ``streaming`` (exactly-once
streaming roll-ups and version merges).
"""

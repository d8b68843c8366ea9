"""riskflow: fraud-detection rules and their operators on Apache Spark.

Seven rules (high amount, transaction burst, unknown device, password change,
account takeover, account emptying and impossible travel) run over stored
history as batch DataFrame jobs and over live feeds as Structured Streaming
queries.  Packages:

* ``sources``   decoding raw topic records, profile tables, client files, sinks
* ``functions`` column expressions: alert records, predicates, geodesy
* ``operators`` windows, sequences, as-of state, profile joins, lateness
* ``plans``     the rules, alert reports and incremental runs
* ``streaming`` the same rules as streaming queries with checkpoints
"""

__version__ = "0.1.0"

"""shoplens: e-commerce behaviour analytics on Spark DataFrames.

The package rolls a site's action log up into session profiles, filters them
by task criteria, reports session-length distributions, ranks categories and
products, draws repeatable hour-stratified session samples, and screens an
ad-click message stream against a changing blacklist.

Layout:

* ``functions`` - column expressions (parsers for times, id lists, key=value
  records, ad-click lines, length buckets).
* ``operators`` - DataFrame-to-DataFrame transformations.
* ``sources`` - table reads and writes (files, catalog tables, JDBC, Kafka).
* ``plans`` - runnable queries and jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs over the ad-click topic.
"""

__version__ = "0.1.0"

"""feedgate: contract-checked, idempotent ingestion of recurring delimited files on Spark.

Layers: ``sources`` read the stage and the feed's tables, ``functions`` hold
column expressions, ``operators`` are DataFrame-to-DataFrame steps, ``plans``
compose them into the scheduled runs, ``streaming`` runs them on arriving
data, and ``jobs`` are the entry points that take a session and a tables
folder.
"""

__version__ = "0.1.0"

"""riskmesh: geospatial incident-risk analytics on Spark.

Layers: ``sources`` (raw tables and lake I/O), ``functions`` (column rules),
``operators`` (DataFrame → DataFrame steps), ``plans`` (jobs over a folder of
raw tables) and ``streaming`` (incremental ingestion).
"""

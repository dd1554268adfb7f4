"""landlens: clean, profile, model and price land-parcel listings with Spark.

Subpackages: ``sources`` (readers and the shared work folder), ``functions``
(column helpers), ``operators`` (DataFrame steps), ``plans`` (jobs, the model
store and the named queries) and ``streaming`` (Structured Streaming jobs).
"""

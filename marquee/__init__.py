"""marquee: film-catalogue analytics on Spark.

A wide, dirty film catalogue is cleaned and modelled three ways -- as normalized
tables, as nested JSON documents and as a star schema -- and each model answers
its own family of questions.  Every job is a function from DataFrames (or a
table folder) to a DataFrame, built on Spark's DataFrame, SQL and Structured
Streaming operators so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"

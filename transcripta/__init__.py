"""transcripta: versioned academic-record analytics on Apache Spark.

The library turns landed grade-portal responses into typed staging rows, keeps
every grade correction as a new version, builds cumulative nested histories and
computes weighted term averages, honors, yearly summaries and running averages
for a whole student population.  Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the work and it runs unchanged from a laptop to a
cluster.
"""

__version__ = "0.1.0"

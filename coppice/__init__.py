"""coppice: orchard LiDAR to per-plant biomass and carbon, as Spark DataFrame jobs.

Point clouds, rasters, plant markers and polygons are ordinary DataFrames keyed by
``survey_id``, so one job processes every survey of a delivery at once.

Subpackages
-----------
sources     readers for the delivered tables (points, rasters, markers, extents, weighings)
functions   column-expression helpers (projection, grid addressing, allometry, naming, statistics)
operators   DataFrame-to-DataFrame building blocks (filters, joins, windows, grouped kernels)
plans       the named jobs, each a function of (spark, folder) returning a DataFrame
streaming   the incremental tile ingest built on Structured Streaming
"""

__version__ = "0.1.0"

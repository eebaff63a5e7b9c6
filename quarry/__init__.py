"""quarry: line-oriented ingestion, statistics and machine learning on Spark.

The library turns landed text lines (JSON Lines, delimited text, LIBSVM,
plain number lists) and typed feeds into conformed tables, statistics,
features, fitted models and evaluation reports.  Every function takes and
returns DataFrames; the caller owns the SparkSession.

Layout:
    sources    -- reading landed lines and typed tables, parsing formats
    functions  -- Column-level helpers (tokens, numbers, paths, hashing)
    operators  -- reusable DataFrame operators (curves, metrics, stats, models)
    plans      -- the named jobs, each a function of (spark, folder)
    streaming  -- continuous versions of the ingestion and counting jobs
"""

__version__ = "0.1.0"

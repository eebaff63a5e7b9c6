"""Named jobs: each is a function of (spark, folder) returning a DataFrame."""

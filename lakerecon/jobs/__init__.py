"""Ready-made jobs over a replica store folder: each takes (spark, root) and returns a DataFrame.

``root`` is a folder of Parquet table images (see ``lakerecon.sources.images``). Jobs that
keep state write below the session's shared folder (``spark.checkpoint.dir``).
"""

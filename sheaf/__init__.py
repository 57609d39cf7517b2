"""sheaf: Spark jobs for text, basket, post, rating, clinical and feed analytics.

Every operator is a plain function over DataFrames or Columns, built from
Spark SQL expressions and ``pyspark.ml`` estimators so that Catalyst plans it
and the cluster runs it.  Sub-packages:

``functions``  Column-level helpers (classic splitting, integer arrays, bigrams, hashed splits).
``sources``    Readers for text, delimited, CSV and JSON Lines inputs, with quarantine.
``operators``  Table operators grouped by domain (posts, baskets, ratings, ...).
``plans``      End-to-end jobs that read tables from a folder and write results.
``streaming``  Structured Streaming jobs over the post feed.
"""

__version__ = "0.1.0"

"""reelframe: batch and streaming analytics for a movie-ratings service on Apache Spark.

The package is a set of plain functions from DataFrames (or table folders) to
DataFrames.  ``sources`` reads and validates raw text and tables,
``functions`` holds column expressions, ``operators`` holds reusable
relational, sketching and machine-learning operators, ``plans`` holds the
end-to-end jobs, and ``streaming`` keeps some of those jobs current over
Structured Streaming.
"""

__version__ = "0.1.0"

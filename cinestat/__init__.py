"""cinestat: batch and streaming analytics for a movie-ratings service on Spark.

The package turns raw delimited feed lines (ratings, movies, users, genres)
into typed tables with quarantined rejects, computes rating analytics over
them, and moves movies and ratings to and from a document store as Extended
JSON documents. Every job is built from DataFrame operations and built-in
column expressions so that Catalyst plans it and it scales out.
"""

__version__ = "0.1.0"

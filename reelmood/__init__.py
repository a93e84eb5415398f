"""reelmood: movie-review sentiment analytics on Spark, in batch and streaming form."""

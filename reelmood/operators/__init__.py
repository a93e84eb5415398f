"""DataFrame-to-DataFrame building blocks: validation, metrics, TF-IDF, the model and scoring."""

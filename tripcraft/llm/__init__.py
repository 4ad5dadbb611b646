"""Training-data preparation over document and embedding tables."""

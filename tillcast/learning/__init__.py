"""Feature encoding, model training, tuning, explainability and segmentation on Spark MLlib."""

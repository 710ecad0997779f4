"""Models trained on check-in data. Each model is a table built with Spark and applied via joins."""

"""Training-data preparation: text, vector, URL and conversation operators on Spark."""

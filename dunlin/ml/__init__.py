"""Feature pipelines, model search and scoring with Spark ML."""

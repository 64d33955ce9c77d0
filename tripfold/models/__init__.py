"""Small models trained on ride data with Spark MLlib."""

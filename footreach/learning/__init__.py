"""Models that impute missing data, trained with Spark MLlib and evaluated on held-out rows."""

"""Models of deposit behaviour. Features are built with DataFrames and fitted with Spark ML."""

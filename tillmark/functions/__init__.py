"""Native Spark SQL column expressions. None of them trigger a Spark job."""

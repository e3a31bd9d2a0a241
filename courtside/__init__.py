"""Basketball scores, statistics and news on PySpark: feeds, warehouse, reports and streams."""

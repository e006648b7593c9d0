"""Models trained on vessel traffic with Spark ML, using features built from DataFrame aggregations."""

"""Row-level Spark SQL expression strings and the functions that build them."""

"""General-purpose DataFrame operators that Spark either lacks or implements by sending all rows to a single task."""

"""Jobs over a folder of stored tables: one function of (spark, folder) per query."""

"""curdle: demand and pricing analytics for a product catalog and its sales feed, on Spark.

The library turns a product master and a sales history into an enriched fact table,
profiles it, fits a pooled linear demand model from distributed moments, recommends a
revenue-maximising price per product within guardrails drawn from observed prices, and
values what-if cases (a uniform price change, delisting weak brands).

Layout:
    functions/  column expressions shared by every job (cleaning, dates, rounding, text)
    sources/    readers for the stored tables and for raw CSV uploads
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs over a folder of tables: one function of (spark, folder) per query
    streaming/  incremental versions of the load and of the running statistics
"""

__version__ = "0.1.0"

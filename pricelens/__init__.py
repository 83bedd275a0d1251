"""pricelens: competitor price and stock monitoring on Apache Spark.

Supplier and competitor price lists (delimited text, workbooks, DBF) are
decoded into one table of staged offers, foreign codes are translated to the
owner's catalogue through learned crosswalks, implausible prices are set
aside, and daily minimum prices, stock levels and source freshness are
merged into durable history, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"

"""segwise: customer segmentation of event sign-up sheets on Apache Spark.

Order rows copied from many sign-up sheets are cleaned into valid paid
orders, every customer is scored on five measures (recency, distinct works,
spend, order count, average spend), and the scores feed segment codes,
participation matrices, data-quality reports and a dashboard export.

Every operator is a function over DataFrames or Columns, so jobs chain with
``DataFrame.transform`` and Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"

"""Order analytics on Spark.

Landing feeds of an order marketplace (orders, sellers, products, customers)
are cleaned into a Silver star schema and turned into Gold sales KPIs,
customer profiles, anomaly flags, dashboard reads, statistical tests and
regression models. Every step is a Spark DataFrame plan; only small
summaries (a handful of quantiles, a k x k Gram matrix) reach the driver.
"""

__version__ = "0.1.0"

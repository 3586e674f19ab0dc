"""tradewind: retail van-sales analytics as Spark DataFrame jobs.

From invoice lines and customer tables the library mines frequent itemsets and
association rules, recommends related products from co-purchase similarity,
splits every salesman's customers into size-capped segments with ordered visit
routes and products to pitch, and answers the sales dashboards' reporting
queries.  Every operator is a ``DataFrame -> DataFrame`` function so that
Catalyst plans the whole job; ``tradewind.plans`` composes them into the
named queries and batch jobs.
"""

__version__ = "0.1.0"

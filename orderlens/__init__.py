"""orderlens: order analytics on Spark.

Joins order lines, order headers, products and customers into order-line
events; moves them as JSON messages on a topic; validates them; keeps daily
revenue, country and payment metrics with the same DataFrame operators in
batch and in Structured Streaming; stores them in replay-safe tables; and
ranks the stored results.
"""

__version__ = "0.1.0"

"""orderlens: order analytics for a business-to-business supplier, on Spark.

Customer and product files are landed into a deduplicated raw zone and cleansed
into incrementally loaded tables; order messages from a message bus and exported
order history are validated, quarantined and curated, in batch and with
Structured Streaming; and the two are joined to find the industries whose last
24 hours differ most from their 30-day average.
"""

__version__ = "0.1.0"

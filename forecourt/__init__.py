"""Used-car listing analytics on Apache Spark.

Cleans crawled adverts, benchmarks each asking price against comparable cars, and reports on the
market. A listing is an offer, not a sale: its price is the asking price in euros, and its time
online is a proxy for liquidity.
"""

from forecourt.rules import DEFAULT_RULES, Bands, Rules

__all__ = ["DEFAULT_RULES", "Bands", "Rules"]

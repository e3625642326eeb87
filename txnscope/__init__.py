"""Transaction analytics on Spark.

Reads card-payment uploads of unknown layout, works out which columns hold the
id, amount, time, card, addresses and product code, cleans and enriches the rows
into a partitioned clean zone, scores them with a distributed isolation forest
and builds the volume, settlement, risk and anomaly reports over the result.
Every step is a DataFrame transformation planned by Catalyst.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

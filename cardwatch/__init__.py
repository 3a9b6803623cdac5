"""cardwatch: card-payment screening on Spark.

Types raw payment, card-holder and exchange-rate tables, measures the time,
distance and speed between each user's consecutive payments, flags impossible
travel and large payments abroad, converts amounts to KRW and publishes an
alert fact and a user dimension guarded by data checks.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"

"""spreadbook: payment-economics analytics on Spark.

Prices a B2B payment platform's attempts (tariff in force, monthly provider
volume tier, risk surcharge and fee split), checks and reconciles the
result, and reports KPIs by month, provider, tariff, risk level and
merchant, all as DataFrame plans with exact decimal arithmetic.
"""

__version__ = "0.1.0"

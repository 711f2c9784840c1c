"""profitlane: a Spark-native marketplace profitability warehouse.

Sheet exports of order lines, ad spend and the payment ledger are merged
into raw tables, cleaned, converted from EUR to PLN and published as daily
and per-product profit marts with data-quality checks.
"""

__version__ = "0.1.0"

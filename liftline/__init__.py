"""Marketing uplift analytics on Spark: from POS transactions to a ranked, explained contact list."""

__version__ = "0.1.0"

"""Merchant settlement, bank files and fraud checks for stored-value cards, on PySpark."""

from tillbook.settings import CLASSIC, CORRECTED, Payer, Rules, Settings
from tillbook.sources.books import Books

__all__ = ["CLASSIC", "CORRECTED", "Books", "Payer", "Rules", "Settings"]

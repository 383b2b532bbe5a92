"""Suppliers, purchase orders, prices and replenishment."""

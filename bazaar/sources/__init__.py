"""Readers of the raw tables: order lines, paged order exports, daily
customer and product extracts and exchange-rate payloads."""

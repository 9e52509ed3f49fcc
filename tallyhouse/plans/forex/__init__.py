"""Forex tick processing: hourly rates, price bars and indicators."""

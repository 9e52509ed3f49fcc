"""Ledger jobs for shared expenses, payment requests and payments."""

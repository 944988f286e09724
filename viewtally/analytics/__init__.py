"""Analyses of stored traffic.

Each analysis takes the fact table as a DataFrame and filters it with
:func:`viewtally.operators.views.select_valid_views`. Those that also take the ledger include only
loaded hours, to distinguish hours with no traffic from hours that were never loaded. Strings are
compared exactly and sorted by code point.
"""

"""Reusable DataFrame operators (``DataFrame -> DataFrame``).

Operators take column names as arguments, so they work on any table; only the
modules in :mod:`starloom.plans` know the CRM and ERP layouts.
"""

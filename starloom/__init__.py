"""starloom: a PySpark warehouse that turns raw CRM and ERP extracts into a sales star schema.

Layers:
  * raw ("bronze"): typed copies of six source extracts, loaded from CSV deliveries;
  * cleaned ("silver"): one cleaning job per extract;
  * published ("gold"): customer and product dimensions and a sales fact.

Every transformation is a DataFrame function, so Catalyst plans it and the
work runs on the executors.  See the README for the module map.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]

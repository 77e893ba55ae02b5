"""starloom: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a silver
layer and modelled into a gold star schema (two dimensions, one fact and two
reports).  Analytics, data-quality checks and streaming loads run on top of it.
Everything is expressed with DataFrame operators and built-in Spark expressions,
so the same code serves a laptop sample and a cluster-sized table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Layered batch processing of sales records on Apache Spark.

Raw CSV deliveries are loaded into a bronze table (every field as text, with
lineage), typed, trimmed and priced into a silver table with exact decimal
money, and summarized into a gold table of completed sales per order date,
region and category. Profiles, reconciliations and a quality gate show that
the layers agree. Every operator is a plain DataFrame function so Catalyst
can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"

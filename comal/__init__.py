"""comal: Spark jobs for a food-production kitchen and its point of sale.

Kitchen production: daily plans per product and destination, production
records folded from start and finish events, live boards, plan-versus-actual
reports, keyed merges and a legacy-to-current schema migration.

Point of sale: ticket lines net of tax, margins, venue tags, rule-based
product categories, KPIs and a BI export.

Every operator is a DataFrame -> DataFrame function built on Spark SQL
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scans
and plans the shuffles.
"""

__version__ = "0.1.0"

"""starhouse: an e-commerce warehouse built on Spark DataFrames.

Raw marketplace feeds (orders, items, payments, reviews, customers, sellers,
GPS samples, products, category names, states) are loaded into a typed
*bronze* layer, cleaned and imputed into a *silver* layer, and published as a
*gold* star schema (five dimensions and a sales fact).  Data-quality checks and
sales reports run on top.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
relational operators, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the joins.  Only writes and the staging step of the
gap-free key numbering run Spark actions; everything else stays lazy.
"""

__version__ = "0.1.0"

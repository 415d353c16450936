"""emporium: a commerce warehouse built on Spark DataFrames.

Raw customers, products, orders and web events are loaded idempotently,
cleaned (bronze), shaped into dimensions and facts (silver) and summarised
into marts (gold), with data-quality gates between layers and a ledger row
for every run.  Every step is a function from DataFrames to a DataFrame made
of built-in Spark expressions, so Catalyst plans the whole chain.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

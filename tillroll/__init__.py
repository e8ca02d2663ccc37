"""Spark jobs for an online shop's order data.

The package generates, exports, splits, validates, loads and reports on five
related shop tables (categories, customers, products, order headers, order
lines).  Every job is a DataFrame plan: column expressions live in
``tillroll.functions``, readers in ``tillroll.sources``, reusable relational
steps in ``tillroll.operators``, the jobs themselves in ``tillroll.plans`` and
the incremental versions in ``tillroll.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

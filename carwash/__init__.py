"""carwash: a PySpark data-quality engine for relational registries.

Load typed tables, validate keys and constraints, profile ranges and value
distributions, normalise identifiers, repair bad values with per-category
rules and fallback group modes, and report what changed and what is still
invalid. Every operator is a lazy DataFrame transformation built from Spark's
own expressions; the vehicle registry rules are one preset among possible
others (see ``carwash.plans.cleaning``).
"""

__version__ = "0.1.0"

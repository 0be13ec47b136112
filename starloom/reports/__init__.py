"""Reports over the star schema.

Loads may write duplicate facts and dimension members, so reports deduplicate identical facts
and use one row per surrogate key from each dimension.
"""

"""Query plans: one function per query, each taking (spark, root) where
``root`` is the folder holding the input tables, and returning a DataFrame.

Builders that take DataFrames (``build_*``) hold the logic so that jobs can
chain them without re-reading their inputs.
"""

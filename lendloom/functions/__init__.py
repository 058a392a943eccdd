"""Scalar and aggregate expressions, returned as Spark SQL strings.

The tables here have hundreds of columns. A single ``selectExpr`` builds such a projection several
times faster than a tree of ``Column`` objects. Wrap any expression in ``F.expr`` to mix the two.
"""

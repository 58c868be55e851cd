"""Scalar expression helpers.

Except for the Keccak hash, these functions take and return Spark SQL expression strings for use in
``selectExpr``, ``where`` and ``expr``. The expressions run in the JVM, with ANSI mode on or off.
"""

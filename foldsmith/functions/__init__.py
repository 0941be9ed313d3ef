"""Builders of SQL expression strings for ``selectExpr``, ``where`` and ``expr``. None of them triggers a Spark job.

Most expressions are repeated for every feature. Passing Spark one SQL string is far cheaper than building the
same expression through many Column API calls from Python.
"""

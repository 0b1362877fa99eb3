"""Diagnostic views that each apply a single business rule to a full extract.

The business tables combine many rules and cover only in-scope stations. When a row there is wrong
or missing, use these views to see the result of one rule on every source row.
"""

"""The nine business tables, each defined as a lazy DataFrame over the raw extracts.

Column names match those used by the CRM and dashboard users, so many are in Portuguese.
"""

"""DataFrame-to-DataFrame transformations.

Amounts are in milliunits, with outflows negative. Aggregations and joins are scoped by owner unless stated otherwise.
"""

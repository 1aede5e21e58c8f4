"""Models trained on the categories and confirmations provided by owners.

Every model has ``fit``, ``save`` and ``load``, plus a prediction method. Training and prediction run as Spark jobs.
"""

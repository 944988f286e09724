"""Traffic models: forecasting, imputation, scoring and clustering.

They use the same input rows as :mod:`viewtally.analytics`. Models evaluated on the latest date
exclude that date from training.
"""

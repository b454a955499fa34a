"""One regression model per store segment: features, training, tuning and scoring.

Rows stay on the executors. Only aggregates and model parameters are collected to the driver.
"""

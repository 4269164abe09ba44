"""Spark ML jobs that train models on historical gateway data.

Each job saves its fitted `model` to the output directory. Prediction jobs also write a
`report.json` with evaluation metrics on held-out data.
"""

"""Models trained on historical data: costs, forecasts, win probability and job anomalies.

Each model has a ``train`` function that fits it and returns the scored rows. Artifacts, such as the
fitted model and its evaluation metrics, are written to a directory specified by the caller.
"""

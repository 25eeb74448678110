"""Pattern discovery and machine learning models trained on the feeds.

Each model is persisted as a small warehouse table, so it can be inspected in SQL. Predictions
always use the persisted model.
"""

"""Model-based reports on the feeds: clustering, prediction, recommendation and route inference.

Feature engineering and training run on Spark; only model coefficients and summary statistics are
collected. Weekly prediction models train only on earlier days, so the target week serves as a holdout.
"""

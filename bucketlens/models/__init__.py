"""Models trained on the logs. They take the same inputs as the reports.

Predictive models use the last archive date as a holdout set: they train on earlier dates and return predictions
alongside actual values, so every run is also a backtest.
"""

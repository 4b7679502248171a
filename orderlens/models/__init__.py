"""Predictive models. Each uses order book data only up to a caller-supplied cutoff date.

Set the cutoff to today to predict, or to an earlier date to backtest against actual outcomes.
"""

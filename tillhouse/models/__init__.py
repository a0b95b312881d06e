"""Customer, payment and demand models. Predictions are backtested on a later holdout period."""

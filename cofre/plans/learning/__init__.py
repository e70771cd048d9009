"""Model training and scoring on the bank's data."""

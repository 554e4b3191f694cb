"""Credit feature engineering for the application and history tables."""

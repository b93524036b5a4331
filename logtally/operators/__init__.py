"""The data work, as functions of DataFrames that run on stored tables and streams alike."""

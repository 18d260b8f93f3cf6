"""Build the silver layer of the data lake."""

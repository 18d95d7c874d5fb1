"""Models of risk, demand and borrower behaviour, trained and applied on Spark."""

"""Table builders and analyses over the transaction data model."""

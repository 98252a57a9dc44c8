"""Table sources and the model store."""

"""Lightweight models trained on the snapshot history with Spark. Each returns predictions with held-out actuals."""

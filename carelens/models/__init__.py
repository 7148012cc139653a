"""Machine learning jobs. Training runs in Spark; only model parameters are collected."""

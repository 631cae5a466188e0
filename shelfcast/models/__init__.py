"""Demand and delivery models: fitting, scoring and the model registry."""

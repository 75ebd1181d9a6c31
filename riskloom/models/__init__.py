"""Fraud classification, anomaly detection and feature preprocessing."""

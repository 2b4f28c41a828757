"""Churn, customer value and segmentation models on MLlib, with preprocessing and evaluation."""

"""Segmentation, prediction and anomaly scoring. Feature engineering and model training run on the cluster."""

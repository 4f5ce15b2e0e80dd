"""Forecasting, segmentation and propensity models trained on warehouse data.

Each predictor trains only on data before a cutoff and returns actual outcomes, where known,
alongside its predictions so that its accuracy can be evaluated.
"""

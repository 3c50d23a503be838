"""Latent factor models: training, scoring, evaluation and top-k search."""

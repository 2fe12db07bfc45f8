"""Distributed training, persistence and inference for statistical models."""

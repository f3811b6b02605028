"""Distributed training and scoring of many models at once."""

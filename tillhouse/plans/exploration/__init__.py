"""Exploratory analysis of the source datasets: clustering, distances and feature importance."""

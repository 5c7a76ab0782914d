"""Customer segmentation: model training, segment profiling and synthetic customer generation."""

"""DataFrame-to-DataFrame operators: segmentation logic and general-purpose helpers."""

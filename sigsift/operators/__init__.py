"""DataFrame-to-DataFrame building blocks of the classification workflow."""

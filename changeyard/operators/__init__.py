"""DataFrame-to-DataFrame steps of the capture and warehouse paths."""

"""Models trained on the labels and on the corpus itself."""

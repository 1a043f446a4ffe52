"""Feature extraction for the classifiers: mean word vectors and optional one-hot encoded attributes."""

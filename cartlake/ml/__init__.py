"""Statistics and classifiers over order features and documents."""

"""Machine learning jobs that train on labelled rows to predict missing values."""

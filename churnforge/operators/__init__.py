"""DataFrame operators: dataset assembly, features, profiles, sampling, preprocessing, metrics, learners and search."""

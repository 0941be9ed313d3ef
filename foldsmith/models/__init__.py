"""Classifiers that train many models in shared Spark jobs, one per fold or group and hyperparameter setting."""

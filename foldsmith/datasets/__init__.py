"""Dataset definitions: column names, value bounds, category mappings and hyperparameter grids."""

"""Dataset-agnostic pipelines composed from operators: cleaning, preparation, fold layouts and model selection."""

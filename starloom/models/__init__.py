"""Models trained on the star schema, with steps for training, scoring and holdout evaluation."""

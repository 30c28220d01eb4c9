"""Feature encoders, distributed learners, saved model bundles and the model registry."""

"""Dataset-agnostic DataFrame-to-DataFrame operators."""

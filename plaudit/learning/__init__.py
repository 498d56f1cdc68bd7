"""Local models trained on stored reviews, for working without a hosted model."""
